SELECT household_key, in_campaign, count(DISTINCT day) AS num_days FROM flagged_sales GROUP BY ALL
