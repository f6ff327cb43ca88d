WITH rates AS (
    SELECT *, 1 - in_campaign AS in_baseline,
           coalesce((total_spend * 1000000)::BIGINT // nullif(num_days, 0), 0) * 0.000001 AS rate
    FROM period_spend
    JOIN household_active_days USING (household_key, in_campaign)
    WHERE category IS NOT NULL
)
SELECT household_key, category,
       sum(total_spend * in_baseline)::DECIMAL(20, 2) AS baseline_spend,
       sum(num_days * in_baseline)::BIGINT AS baseline_days,
       sum(total_spend * in_campaign)::DECIMAL(20, 2) AS campaign_spend,
       sum(num_days * in_campaign)::BIGINT AS campaign_days,
       sum(rate * in_baseline)::DECIMAL(38, 6) AS baseline_spend_per_day,
       sum(rate * in_campaign)::DECIMAL(38, 6) AS campaign_spend_per_day,
       sum(rate * (in_campaign - in_baseline))::DECIMAL(38, 6) AS lift_per_day,
       (count(*) FILTER (num_days >= 5) = 2)::INT AS is_reliable
FROM rates
GROUP BY ALL
