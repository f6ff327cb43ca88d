WITH cases(table_name, rule, observed) AS (
    SELECT 'dim_date', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_date GROUP BY day_number)
    UNION ALL
    SELECT 'dim_household', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_household GROUP BY household_key)
    UNION ALL
    SELECT 'dim_product', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_product GROUP BY product_id)
    UNION ALL
    SELECT 'dim_campaign', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_campaign GROUP BY campaign_id)
    UNION ALL
    SELECT 'dim_store', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_store GROUP BY store_id)
    UNION ALL
    SELECT 'dim_coupon', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM dim_coupon GROUP BY coupon_upc, campaign_id, product_id)
    UNION ALL
    SELECT 'fact_store_promotion', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fact_store_promotion GROUP BY product_id, store_id, week_no)
    UNION ALL
    SELECT 'fact_campaign_lift', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fact_campaign_lift GROUP BY household_key, category)
    UNION ALL
    SELECT 'dim_coupon', 'fk_campaign_id', count(campaign_id)
    FROM dim_coupon ANTI JOIN dim_campaign USING (campaign_id)
    UNION ALL
    SELECT 'fact_transactions', 'fk_household_key', count(household_key)
    FROM fact_transactions ANTI JOIN dim_household USING (household_key)
    UNION ALL
    SELECT 'fact_transactions', 'fk_product_id', count(product_id)
    FROM fact_transactions ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_transactions', 'fk_store_id', count(store_id)
    FROM fact_transactions ANTI JOIN dim_store USING (store_id)
    UNION ALL
    SELECT 'fact_transactions', 'fk_day_number', count(day_number)
    FROM fact_transactions ANTI JOIN dim_date USING (day_number)
    UNION ALL
    SELECT 'fact_coupon_redemption', 'fk_household_key', count(household_key)
    FROM fact_coupon_redemption ANTI JOIN dim_household USING (household_key)
    UNION ALL
    SELECT 'fact_coupon_redemption', 'fk_day_number', count(day_number)
    FROM fact_coupon_redemption ANTI JOIN dim_date USING (day_number)
    UNION ALL
    SELECT 'fact_coupon_redemption', 'fk_product_id', count(product_id)
    FROM fact_coupon_redemption ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_store_promotion', 'fk_product_id', count(product_id)
    FROM fact_store_promotion ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_store_promotion', 'fk_store_id', count(store_id)
    FROM fact_store_promotion ANTI JOIN dim_store USING (store_id)
    UNION ALL
    SELECT 'fact_campaign_lift', 'fk_household_key', count(household_key)
    FROM fact_campaign_lift ANTI JOIN dim_household USING (household_key)
    UNION ALL
    SELECT 'fact_transactions', 'row_count', count(*) - (SELECT count(*) FROM clean_transactions)
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_store_promotion', 'row_count', count(*) - (SELECT count(*) FROM clean_causal_data)
    FROM fact_store_promotion
    UNION ALL
    SELECT 'fact_campaign_lift', 'min_days', count(*) FILTER (least(*COLUMNS('_days$')) < 5)
    FROM fact_campaign_lift
    UNION ALL
    SELECT 'fact_coupon_redemption', 'events',
           count(DISTINCT redemption_event_key) - (SELECT count(*) FROM clean_coupon_redempt)
    FROM fact_coupon_redemption
)
SELECT *, if(observed = 0, 'PASS', 'FAIL') AS status FROM cases
