WITH held AS (
    SELECT household_key,
           TRY_CAST(regexp_extract(campaign, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT)
               AS campaign
    FROM campaign_holdout
    WHERE household_key IS NOT NULL
), audience AS (
    SELECT household_key, campaign, true AS is_held_out FROM held
    UNION
    SELECT household_key, campaign, false
    FROM clean_campaign_table ANTI JOIN held USING (household_key, campaign)
), periods AS (
    SELECT campaign, min(start_day)::INT AS first_day, max(end_day)::INT - first_day + 1 AS days
    FROM clean_campaign_desc
    WHERE start_day <= end_day
    GROUP BY campaign
), spends AS (
    SELECT campaign, household_key, is_held_out, days,
           sum(if(day >= first_day - days AND day < first_day, sales_value, 0)) AS earlier,
           sum(if(day >= first_day AND day < first_day + days, sales_value, 0)) AS later
    FROM audience
    JOIN periods USING (campaign)
    LEFT JOIN clean_transactions USING (household_key)
    GROUP BY ALL
), arms AS (
    SELECT campaign, floor(log2(greatest(earlier, 1))) AS band, is_held_out, count(*) AS n,
           avg((later - earlier) / days) AS mean, var_samp((later - earlier) / days) / n AS noise
    FROM spends
    GROUP BY campaign, band, is_held_out
), bands AS (
    SELECT *, sum(n) OVER both_arms AS size,
           count(*) FILTER (n > 1) OVER both_arms = 2 AS is_compared
    FROM arms
    WINDOW both_arms AS (PARTITION BY campaign, band)
)
SELECT campaign,
       sum(if(is_held_out, 0, n))::BIGINT AS mailed_households,
       sum(if(is_held_out, n, 0))::BIGINT AS held_out_households,
       sum(if(is_compared, 0, n))::BIGINT AS uncompared_households,
       sum(size * if(is_held_out, -mean, mean)) FILTER (is_compared) / sum(n) FILTER (is_compared)
           AS effect_per_day,
       sqrt(sum(size * size * noise) FILTER (is_compared)) / sum(n) FILTER (is_compared)
           AS standard_error
FROM bands
GROUP BY campaign
