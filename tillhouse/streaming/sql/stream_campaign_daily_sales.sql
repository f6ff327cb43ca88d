SELECT campaign, day, count(*) AS line_count, count(DISTINCT household_key) AS household_count,
       sum(sales_value)::DECIMAL(20, 2) AS spend
FROM clean_transactions
JOIN exposed_days USING (household_key, day)
GROUP BY ALL
