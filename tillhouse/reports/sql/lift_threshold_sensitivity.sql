WITH pairs AS (
    SELECT min(distinct_days) AS fewest_days,
           sum((2 * in_campaign - 1) * ((total_spend * 1000000)::BIGINT // distinct_days)) AS micros
    FROM period_spend
    WHERE distinct_days > 0 AND upper(category) IS DISTINCT FROM 'COUPON/MISC ITEMS'
    GROUP BY household_key, category
    HAVING count(*) = 2
)
SELECT min_days::INT AS min_days,
       count(*) AS pair_count,
       count(*) FILTER (micros > 0) AS gaining_pairs,
       avg(micros) / 1000000 AS mean_lift,
       stddev_pop(micros) / 1000000 AS lift_stddev
FROM (SELECT *, unnest(generate_series(1, 10)) AS min_days FROM pairs)
WHERE fewest_days >= min_days
GROUP BY min_days
