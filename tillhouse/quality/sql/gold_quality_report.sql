WITH findings(table_name, rule, observed, expected) AS (
    SELECT 'dim_campaign', 'row_count', count(*), (SELECT count(*) FROM clean_campaign_desc)
    FROM dim_campaign
    UNION ALL
    SELECT 'dim_household', 'row_count', count(*), (SELECT count(*) FROM add_unknown_households)
    FROM dim_household
    UNION ALL
    SELECT 'dim_product', 'row_count', count(*), (SELECT count(*) FROM clean_product)
    FROM dim_product
    UNION ALL
    SELECT 'fact_transactions', 'row_count', count(*), (SELECT count(*) FROM clean_transactions)
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_store_promotion', 'row_count', count(*), (SELECT count(*) FROM clean_causal_data)
    FROM fact_store_promotion
    UNION ALL
    SELECT 'fact_transactions', 'sales_sum', sum(sales_value),
           (SELECT sum(sales_value) FROM clean_transactions)
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_coupon_redemption', 'events', count(DISTINCT redemption_event_key),
           (SELECT count(*) FROM clean_coupon_redempt)
    FROM fact_coupon_redemption
    UNION ALL
    SELECT 'calendar_seed', 'sequence', count(*), max(day_number) - min(day_number) + 1
    FROM calendar_seed
    UNION ALL
    SELECT 'dim_date', 'coverage', max(day), 719
    FROM (SELECT day FROM clean_transactions UNION ALL SELECT end_day FROM clean_campaign_desc)
    UNION ALL
    SELECT 'fact_campaign_lift', 'pair_bound', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT household_key, category FROM period_spend))
    FROM fact_campaign_lift
    UNION ALL
    SELECT 'dim_coupon', 'lookup', count(*), 0
    FROM dim_coupon WHERE campaign_type IS NULL
    UNION ALL
    SELECT 'fact_coupon_redemption', 'lookup', count(*), 0
    FROM fact_coupon_redemption WHERE product_id IS NULL
    UNION ALL
    SELECT 'fact_store_promotion', 'lookup', count(*), 0
    FROM fact_store_promotion WHERE week_start_date IS NULL OR week_end_date IS NULL
    UNION ALL
    SELECT 'dim_store', 'not_null', count(*), 0
    FROM dim_store WHERE store_id IS NULL
    UNION ALL
    SELECT 'fact_transactions', 'null_keys', count(*), 0
    FROM fact_transactions WHERE list_count([household_key, product_id, store_id, day_number]) < 4
    UNION ALL
    SELECT 'fact_transactions', 'null_measures', count(*), 0
    FROM fact_transactions WHERE sales_value IS NULL OR quantity IS NULL
    UNION ALL
    SELECT 'fact_transactions', 'negative', count(*), 0
    FROM fact_transactions WHERE least(sales_value, quantity) < 0
    UNION ALL
    SELECT 'fact_campaign_lift', 'negative', count(*), 0
    FROM fact_campaign_lift WHERE least(baseline_spend, campaign_spend) < 0
    UNION ALL
    SELECT 'fact_campaign_lift', 'not_null', count(*), 0
    FROM fact_campaign_lift WHERE list_count([*COLUMNS('_spend$|_per_day$')]) < 5
    UNION ALL
    SELECT table_name, rule, observed, 0
    FROM gold_contract_suite
    WHERE rule = 'min_days'
       OR (rule = 'unique' AND (table_name = 'dim_campaign' OR table_name LIKE 'fact%'))
       OR (rule LIKE 'fk%' AND table_name = 'fact_transactions')
), figures AS (
    SELECT table_name, rule, coalesce(COLUMNS('observed|expected'), 0)::DECIMAL(38, 2) FROM findings
)
SELECT *,
       if(observed = expected OR (rule IN ('coverage', 'pair_bound') AND observed < expected),
          'PASS', 'FAIL') AS status
FROM figures
