SELECT campaign,
       count(*) AS line_count,
       sum(sales_value)::DECIMAL(20, 2) AS spend,
       count(covered) AS covered_lines,
       coalesce(sum(sales_value) FILTER (covered), 0)::DECIMAL(20, 2) AS covered_spend,
       coalesce(sum(coupon_disc) FILTER (covered), 0)::DECIMAL(20, 2) AS covered_coupon_disc,
       count(DISTINCT household_key) FILTER (covered) AS covered_households
FROM clean_transactions
JOIN exposed_days USING (household_key, day)
LEFT JOIN (SELECT DISTINCT campaign, product_id, true AS covered FROM clean_coupon)
    USING (campaign, product_id)
GROUP BY ALL
