SELECT campaign_days, count(*) AS pair_count
FROM household_day_lift
GROUP BY ALL
ORDER BY campaign_days
LIMIT 10
