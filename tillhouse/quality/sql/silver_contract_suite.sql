WITH filled(table_name, row_count, column_name, filled_rows) AS (
    SELECT 'campaign_desc', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(description|campaign|start_day|end_day)$'))
        FROM clean_campaign_desc) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'campaign_table', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|campaign)$'))
        FROM clean_campaign_table) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'causal_data', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(product_id|store_id|week_no)$'))
        FROM clean_causal_data) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'coupon', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(coupon_upc|campaign)$'))
        FROM clean_coupon) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'coupon_redempt', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|coupon_upc|campaign)$'))
        FROM clean_coupon_redempt) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'hh_demographic', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key)$'))
        FROM add_unknown_households) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'product', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(product_id)$'))
        FROM clean_product) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'transaction_data', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|basket_id|product_id|day)$'))
        FROM clean_transactions) ON COLUMNS(* EXCLUDE row_count))
), cases AS (
    SELECT table_name, 'null_' || column_name AS rule,
           row_count - filled_rows AS observed, row_count
    FROM filled
    UNION ALL
    SELECT DISTINCT table_name, rule, observed, row_count
    FROM silver_quality_report JOIN filled USING (table_name)
    WHERE rule NOT IN ('not_null', 'join_safe')
)
SELECT *, coalesce(observed / nullif(row_count, 0), 0) AS rate,
       CASE WHEN rule = 'mailer_count' THEN 'NOTE' WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END
           AS status
FROM cases
