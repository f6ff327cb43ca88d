SELECT *
FROM clean_transactions
SEMI JOIN (SELECT DISTINCT household_key FROM clean_campaign_table ORDER BY ALL LIMIT 20)
    USING (household_key)
ORDER BY ALL
LIMIT 20000
