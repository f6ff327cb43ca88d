SELECT household_key, day, coupon_upc, campaign,
       count(basket_id) AS matched_lines,
       coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS matched_spend,
       coalesce(sum(coupon_disc), 0)::DECIMAL(20, 2) AS matched_coupon_disc,
       min(basket_id) AS first_basket_id
FROM clean_coupon_redempt
LEFT JOIN clean_coupon USING (coupon_upc, campaign)
LEFT JOIN clean_transactions USING (household_key, day, product_id)
GROUP BY ALL
