WITH rates AS (
    SELECT *, (total_spend * 1000000)::BIGINT // distinct_days * 0.000001 AS rate
    FROM period_spend
    WHERE distinct_days >= 5
)
SELECT outside.household_key, outside.category,
       outside.total_spend AS baseline_spend, outside.distinct_days AS baseline_days,
       inside.total_spend AS campaign_spend, inside.distinct_days AS campaign_days,
       outside.rate::DECIMAL(38, 6) AS baseline_spend_per_day,
       inside.rate::DECIMAL(38, 6) AS campaign_spend_per_day,
       (inside.rate - outside.rate)::DECIMAL(38, 6) AS lift_per_day,
       coalesce(upper(outside.category) = 'COUPON/MISC ITEMS', false)::INT AS is_catchall_category
FROM rates AS outside
JOIN rates AS inside
    ON inside.household_key = outside.household_key
    AND inside.category IS NOT DISTINCT FROM outside.category
WHERE outside.in_campaign = 0 AND inside.in_campaign = 1
