WITH lines AS (
    SELECT department, basket_id, household_key, sales_value,
           unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([strftime(calendar_date, '%Y-%m'), year || '-Q' || quarter, year::VARCHAR, 'all'])
               AS period
    FROM enrich_transactions
    JOIN dim_date ON day = day_number
)
SELECT department, grain, period,
       count(*) AS line_count,
       count(DISTINCT basket_id) AS basket_count,
       count(DISTINCT household_key) AS household_count,
       sum(sales_value)::DECIMAL(20, 2) AS spend
FROM lines
GROUP BY ALL
