WITH lines AS (
    SELECT household_key, commodity_desc AS category, day, sales_value,
           exposed IS NOT NULL AS inside
    FROM typed_sales
    JOIN clean_product USING (product_id)
    LEFT JOIN (SELECT DISTINCT household_key, day, 1 AS exposed FROM exposed_days)
        USING (household_key, day)
), totals AS (
    SELECT household_key, category,
           sum(sales_value) FILTER (NOT inside)::DECIMAL(20, 2) AS baseline_spend,
           count(DISTINCT day) FILTER (NOT inside) AS baseline_days,
           sum(sales_value) FILTER (inside)::DECIMAL(20, 2) AS campaign_spend,
           count(DISTINCT day) FILTER (inside) AS campaign_days
    FROM lines
    GROUP BY household_key, category
    HAVING least(baseline_days, campaign_days) >= 5
)
SELECT now.*,
       ((now.baseline_spend * 1000000)::BIGINT // now.baseline_days * 0.000001)::DECIMAL(38, 6)
           AS baseline_spend_per_day,
       ((now.campaign_spend * 1000000)::BIGINT // now.campaign_days * 0.000001)::DECIMAL(38, 6)
           AS campaign_spend_per_day,
       (((now.campaign_spend * 1000000)::BIGINT // now.campaign_days
         - (now.baseline_spend * 1000000)::BIGINT // now.baseline_days) * 0.000001)::DECIMAL(38, 6)
           AS lift_per_day,
       coalesce(upper(now.category) = 'COUPON/MISC ITEMS', false)::INT AS is_catchall_category,
       CASE
           WHEN was.household_key IS NULL THEN 'new'
           WHEN (now.baseline_spend, now.baseline_days, now.campaign_spend, now.campaign_days)
              = (was.baseline_spend, was.baseline_days, was.campaign_spend, was.campaign_days)
               THEN 'same'
           ELSE 'changed'
       END AS change
FROM totals AS now
LEFT JOIN fact_campaign_lift AS was
    ON was.household_key = now.household_key AND was.category IS NOT DISTINCT FROM now.category
