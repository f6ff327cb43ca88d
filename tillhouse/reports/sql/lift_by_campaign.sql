WITH rates AS (
    SELECT household_key, category, campaign,
           (sum(sales_value) * 1000000)::BIGINT // count(DISTINCT day) AS micros
    FROM labelled_sales
    LEFT JOIN exposed_days USING (household_key, day)
    WHERE is_catalogued
    GROUP BY household_key, category, campaign
    HAVING count(DISTINCT day) >= 5
)
SELECT inside.campaign,
       count(*) AS pair_count,
       count(DISTINCT inside.household_key) AS household_count,
       count(*) FILTER (inside.micros > outside.micros) AS gaining_pairs,
       avg(inside.micros - outside.micros) / 1000000 AS mean_lift
FROM rates AS inside
JOIN rates AS outside
    ON outside.household_key = inside.household_key
    AND outside.category IS NOT DISTINCT FROM inside.category
WHERE inside.campaign IS NOT NULL AND outside.campaign IS NULL
GROUP BY ALL
