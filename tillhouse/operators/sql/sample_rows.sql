SELECT * FROM clean_transactions ORDER BY day, COLUMNS(*) LIMIT 1000
