WITH steps(step, table_name, rows_read, rows_rejected, rows_written) AS (
    SELECT 1, 'campaign_desc', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(campaign, pattern, 1) AS SMALLINT) IS NULL),
           (SELECT count(*) FROM clean_campaign_desc)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM campaign_desc)
    UNION ALL
    SELECT 2, 'campaign_table', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(household_key, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(campaign, pattern, 1) AS SMALLINT) IS NULL),
           (SELECT count(*) FROM clean_campaign_table)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM campaign_table)
    UNION ALL
    SELECT 3, 'causal_data', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(product_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(store_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(week_no, pattern, 1) AS SMALLINT) IS NULL),
           (SELECT count(*) FROM clean_causal_data)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM causal_data)
    UNION ALL
    SELECT 4, 'coupon', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(product_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(campaign, pattern, 1) AS SMALLINT) IS NULL),
           (SELECT count(*) FROM clean_coupon)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM coupon)
    UNION ALL
    SELECT 5, 'coupon_redempt', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(household_key, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(day, pattern, 1) AS SMALLINT) IS NULL
               OR TRY_CAST(regexp_extract(campaign, pattern, 1) AS SMALLINT) IS NULL),
           (SELECT count(*) FROM clean_coupon_redempt)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM coupon_redempt)
    UNION ALL
    SELECT 6, 'hh_demographic', count(*), 0, (SELECT count(*) FROM clean_hh_demographic)
    FROM hh_demographic
    UNION ALL
    SELECT 7, 'product', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(product_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(manufacturer, pattern, 1) AS INT) IS NULL),
           (SELECT count(*) FROM clean_product)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM product)
    UNION ALL
    SELECT 8, 'transaction_data', count(*),
           count(*) FILTER (TRY_CAST(regexp_extract(household_key, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(basket_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(product_id, pattern, 1) AS BIGINT) IS NULL
               OR TRY_CAST(regexp_extract(store_id, pattern, 1) AS BIGINT) IS NULL),
           (SELECT count(*) FROM clean_transactions)
    FROM (SELECT *, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS pattern FROM transaction_data)
    UNION ALL
    SELECT 9, 'hh_demographic', count(DISTINCT household_key), 0,
           (SELECT count(*) FROM (FROM add_unknown_households EXCEPT FROM clean_hh_demographic))
    FROM clean_transactions
)
SELECT *, 'OK' AS status FROM steps
