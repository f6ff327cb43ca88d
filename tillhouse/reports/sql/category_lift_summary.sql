SELECT category,
       count(*) AS household_count,
       count(*) FILTER (lift_per_day > 0) AS gaining_households,
       count(*) FILTER (lift_per_day < 0) AS losing_households,
       avg(lift_per_day::DOUBLE) AS mean_lift,
       median(lift_per_day::DOUBLE) AS median_lift,
       sum(baseline_spend)::DECIMAL(20, 2) AS baseline_spend,
       sum(campaign_spend)::DECIMAL(20, 2) AS campaign_spend
FROM fact_campaign_lift
WHERE is_catchall_category = 0
GROUP BY category
