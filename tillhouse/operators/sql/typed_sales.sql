-- The usable lines of the main feed, which have no file name, and of the deliveries.
WITH digits AS (
    SELECT file_name, line_no,
           regexp_extract(COLUMNS('_key$|_id$|day|quantity|trans_time|week_no'),
                          '^[\s\v]*([+-]?\d+)[\s\v]*$', 1),
           regexp_extract(COLUMNS('sales_value|_disc$'),
                          '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
    FROM (FROM transaction_data UNION ALL BY NAME FROM read_feed)
), typed AS (
    SELECT file_name, line_no,
           TRY_CAST(COLUMNS('_key$|_id$') AS BIGINT),
           TRY_CAST(COLUMNS('day|trans_time|week_no') AS SMALLINT),
           TRY_CAST(quantity AS INT) AS quantity,
           TRY_CAST(COLUMNS('sales_value|_disc$') AS DECIMAL(10, 2))
    FROM digits
)
SELECT file_name, line_no, household_key, basket_id, day, product_id, quantity,
       coalesce(sales_value, 0.00) AS sales_value, store_id,
       coalesce(retail_disc, 0.00) AS retail_disc, trans_time, week_no,
       coupon_disc, coupon_match_disc
FROM typed
WHERE COLUMNS('_key$|_id$') IS NOT NULL
