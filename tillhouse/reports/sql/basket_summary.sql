SELECT household_key, basket_id, min(day) AS day, min(store_id) AS store_id,
       count(*) AS line_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(sales_value)::DECIMAL(20, 2) AS spend,
       sum(retail_disc + coalesce(coupon_disc, 0) + coalesce(coupon_match_disc, 0))::DECIMAL(20, 2)
           AS discount,
       max(in_campaign) AS in_campaign
FROM flagged_sales
GROUP BY household_key, basket_id
