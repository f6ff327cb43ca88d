SELECT *
FROM clean_transactions
SEMI JOIN clean_campaign_table USING (household_key)
ORDER BY ALL
LIMIT 2000
