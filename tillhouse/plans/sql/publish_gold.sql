WITH relations(table_name, column_count, row_count) AS (
    SELECT 'calendar_seed', 2, count(*) FROM calendar_seed
    UNION ALL
    SELECT 'dim_date', 10, count(*) FROM dim_date
    UNION ALL
    SELECT 'dim_household', 9, count(*) FROM dim_household
    UNION ALL
    SELECT 'dim_product', 8, count(*) FROM dim_product
    UNION ALL
    SELECT 'dim_campaign', 7, count(*) FROM dim_campaign
    UNION ALL
    SELECT 'dim_store', 1, count(*) FROM dim_store
    UNION ALL
    SELECT 'dim_coupon', 4, count(*) FROM dim_coupon
    UNION ALL
    SELECT 'fact_transactions', 12, count(*) FROM fact_transactions
    UNION ALL
    SELECT 'fact_campaign_lift', 10, count(*) FROM fact_campaign_lift
    UNION ALL
    SELECT 'fact_coupon_redemption', 7, count(*) FROM fact_coupon_redemption
    UNION ALL
    SELECT 'fact_store_promotion', 8, count(*) FROM fact_store_promotion
)
SELECT * FROM relations
