SELECT sales.*, coalesce(exposed, 0) AS in_campaign
FROM clean_transactions AS sales
LEFT JOIN (SELECT DISTINCT household_key, day, 1 AS exposed FROM exposed_days)
    USING (household_key, day)
