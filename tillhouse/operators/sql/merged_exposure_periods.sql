SELECT household_key, min(day) AS start_day, max(day) AS end_day,
       count(DISTINCT day)::INT AS period_days, count(DISTINCT campaign) AS campaign_count
FROM (SELECT *, day - dense_rank() OVER (PARTITION BY household_key ORDER BY day) AS run
      FROM exposed_days)
GROUP BY household_key, run
