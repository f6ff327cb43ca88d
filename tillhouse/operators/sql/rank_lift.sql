WITH lifts AS (
    SELECT 'raw' AS measure, household_key, category, lift::DECIMAL(38, 6) AS lift FROM raw_lift
    UNION ALL
    SELECT 'household_day', household_key, category, lift_per_day FROM household_day_lift
    UNION ALL
    SELECT 'category_day', household_key, category, lift_per_day FROM fact_campaign_lift
)
SELECT measure, direction,
       row_number() OVER (
           PARTITION BY measure, direction
           ORDER BY if(direction = 'top', -lift, lift), household_key, category NULLS LAST
       )::INT AS position,
       household_key, category, lift
FROM (SELECT *, unnest(['top', 'bottom']) AS direction FROM lifts)
QUALIFY position <= 10
