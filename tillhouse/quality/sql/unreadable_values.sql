-- Each table gets one extra row that is not counted, so that an empty table lists its columns.
WITH cells(table_name, column_name, text, is_row) AS (
    SELECT 'campaign_desc', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM campaign_desc UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (campaign, start_day, end_day))
    UNION ALL
    SELECT 'campaign_table', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM campaign_table UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (household_key, campaign))
    UNION ALL
    SELECT 'causal_data', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM causal_data UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (product_id, store_id, week_no))
    UNION ALL
    SELECT 'coupon', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM coupon UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (product_id, campaign))
    UNION ALL
    SELECT 'coupon_redempt', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM coupon_redempt UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (household_key, day, campaign))
    UNION ALL
    SELECT 'product', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM product UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (product_id, manufacturer))
    UNION ALL
    SELECT 'transaction_data', column_name, text, is_row
    FROM (SELECT *, true AS is_row FROM transaction_data UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
), classified AS (
    SELECT *,
           coalesce(trim(text, ' '), '') = '' AS is_missing,
           regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS digits,
           regexp_extract(text, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
               AS amount,
           NOT is_missing AND CASE
               WHEN column_name ~ 'sales_value|.*_disc'
                   THEN TRY_CAST(amount AS DECIMAL(10, 2)) IS NULL
               WHEN column_name ~ '.*_(key|id)' THEN TRY_CAST(digits AS BIGINT) IS NULL
               WHEN column_name ~ 'manufacturer|quantity' THEN TRY_CAST(digits AS INT) IS NULL
               ELSE TRY_CAST(digits AS SMALLINT) IS NULL
           END AS is_unreadable
    FROM cells
)
SELECT table_name, column_name,
       (column_name ~ '.*_(key|id)|campaign'
        OR table_name NOT IN ('campaign_desc', 'transaction_data'))::INT AS rejects_row,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND is_missing) AS missing_values,
       count(*) FILTER (is_unreadable) AS unreadable_values,
       min(text) FILTER (is_unreadable) AS example
FROM classified
GROUP BY table_name, column_name
