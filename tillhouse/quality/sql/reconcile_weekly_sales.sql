WITH lines AS (
    SELECT 'bronze' AS layer,
           TRY_CAST(regexp_extract(week_no, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT)
               AS week_no,
           0 AS sales_value
    FROM transaction_data
    UNION ALL
    SELECT 'silver', week_no, sales_value FROM clean_transactions
    UNION ALL
    SELECT 'gold', week_no, sales_value FROM fact_transactions
)
SELECT week_no,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       count(*) FILTER (layer = 'gold') AS gold_rows,
       sum(if(layer = 'silver', sales_value, 0))::DECIMAL(20, 2) AS silver_sales,
       sum(if(layer = 'gold', sales_value, 0))::DECIMAL(20, 2) AS gold_sales,
       if(gold_rows = silver_rows AND gold_sales = silver_sales, 'PASS', 'FAIL') AS status
FROM lines
GROUP BY week_no
