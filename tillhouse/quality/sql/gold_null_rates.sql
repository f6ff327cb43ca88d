WITH filled(table_name, row_count, column_name, filled_rows) AS (
    SELECT 'dim_date', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(day_number|calendar_date)$'))
        FROM dim_date) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'dim_household', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key)$'))
        FROM dim_household) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'dim_product', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(product_id)$'))
        FROM dim_product) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'dim_campaign', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(campaign_id|campaign_type|start_day|end_day)$'))
        FROM dim_campaign) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'dim_store', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(store_id)$'))
        FROM dim_store) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'dim_coupon', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(coupon_upc)$'))
        FROM dim_coupon) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'fact_transactions', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|product_id|store_id|day_number|quantity|sales_value)$'))
        FROM fact_transactions) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'fact_coupon_redemption', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|coupon_upc|campaign_id|day_number|redemption_event_key)$'))
        FROM fact_coupon_redemption) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'fact_store_promotion', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(product_id|store_id|week_no)$'))
        FROM fact_store_promotion) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL
    SELECT 'fact_campaign_lift', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            '^(household_key|category|.*_spend|.*_days)$'))
        FROM fact_campaign_lift) ON COLUMNS(* EXCLUDE row_count))
)
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_count,
       coalesce(null_count / nullif(row_count, 0), 0) AS null_rate,
       if(null_count = 0, 'PASS', 'FAIL') AS status
FROM filled
