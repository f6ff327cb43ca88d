WITH seen AS (
    SELECT TRY_CAST(regexp_extract(store_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
               AS store_id,
           count(*) AS rows_seen
    FROM transaction_data
    GROUP BY 1
)
SELECT store_id, rows_seen,
       rows_seen - count(basket_id) AS rows_rejected,
       count(basket_id) - count(day) AS null_days,
       count(*) FILTER (day NOT BETWEEN 1 AND 719) AS off_calendar_days,
       count(*) FILTER (sales_value < 0 OR quantity < 0) AS negative_lines,
       count(basket_id) FILTER (product_id NOT IN (SELECT product_id FROM clean_product))
           AS unknown_products
FROM seen
LEFT JOIN clean_transactions USING (store_id)
GROUP BY store_id, rows_seen
