WITH memberships AS (
    SELECT DISTINCT household_key, attribute, attribute_value
    FROM dim_household UNPIVOT INCLUDE NULLS (
        attribute_value FOR attribute IN (COLUMNS(* EXCLUDE (household_key, is_unknown_household)))
    )
)
SELECT attribute, attribute_value,
       count(DISTINCT household_key) AS household_count,
       count(*) AS pair_count,
       count(*) FILTER (lift_per_day > 0) AS gaining_pairs,
       avg(lift_per_day::DOUBLE) AS mean_lift
FROM fact_campaign_lift
JOIN memberships USING (household_key)
WHERE is_catchall_category = 0
GROUP BY ALL
