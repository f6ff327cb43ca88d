WITH findings(table_name, rule, observed) AS (
    SELECT 'campaign_desc', 'not_null', count(*) FILTER (
        description IS NULL OR campaign IS NULL OR start_day IS NULL OR end_day IS NULL)
    FROM clean_campaign_desc
    UNION ALL
    SELECT 'campaign_table', 'not_null', count(*) FILTER (
        household_key IS NULL OR campaign IS NULL)
    FROM clean_campaign_table
    UNION ALL
    SELECT 'causal_data', 'not_null', count(*) FILTER (
        product_id IS NULL OR store_id IS NULL OR week_no IS NULL)
    FROM clean_causal_data
    UNION ALL
    SELECT 'coupon', 'not_null', count(*) FILTER (
        coupon_upc IS NULL OR campaign IS NULL)
    FROM clean_coupon
    UNION ALL
    SELECT 'coupon_redempt', 'not_null', count(*) FILTER (
        household_key IS NULL OR coupon_upc IS NULL OR campaign IS NULL)
    FROM clean_coupon_redempt
    UNION ALL
    SELECT 'hh_demographic', 'not_null', count(*) FILTER (household_key IS NULL)
    FROM add_unknown_households
    UNION ALL
    SELECT 'product', 'not_null', count(*) FILTER (product_id IS NULL)
    FROM clean_product
    UNION ALL
    SELECT 'transaction_data', 'not_null', count(*) FILTER (
        household_key IS NULL OR basket_id IS NULL OR product_id IS NULL OR day IS NULL)
    FROM clean_transactions
    UNION ALL
    SELECT 'campaign_desc', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_campaign_desc GROUP BY campaign)
    UNION ALL
    SELECT 'campaign_table', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_campaign_table GROUP BY household_key, campaign)
    UNION ALL
    SELECT 'causal_data', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_causal_data
          GROUP BY product_id, store_id, week_no, display, mailer)
    UNION ALL
    SELECT 'coupon', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_coupon GROUP BY coupon_upc, product_id, campaign)
    UNION ALL
    SELECT 'coupon_redempt', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_coupon_redempt
          GROUP BY household_key, day, coupon_upc, campaign)
    UNION ALL
    SELECT 'hh_demographic', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM add_unknown_households GROUP BY household_key)
    UNION ALL
    SELECT 'product', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_product GROUP BY product_id)
    UNION ALL
    SELECT 'transaction_data', 'unique', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_transactions
          GROUP BY household_key, basket_id, product_id, day)
    UNION ALL
    SELECT 'causal_data', 'join_safe', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM clean_causal_data GROUP BY product_id, store_id, week_no)
    UNION ALL
    SELECT 'causal_data', 'mailer_flag',
           count(*) FILTER (is_unknown_mailer_code <> (mailer = '0')::INT)
    FROM clean_causal_data
    UNION ALL
    SELECT 'causal_data', 'mailer_count', count(*) FILTER (is_unknown_mailer_code = 1)
    FROM clean_causal_data
    UNION ALL
    SELECT table_name, 'fk_' || column_name, coalesce(sum(row_count), 0)::BIGINT
    FROM (VALUES
        ('campaign_table', 'campaign'),
        ('campaign_table', 'household_key'),
        ('causal_data', 'product_id'),
        ('coupon', 'campaign'),
        ('coupon_redempt', 'campaign'),
        ('coupon_redempt', 'coupon_upc'),
        ('coupon_redempt', 'household_key'),
        ('transaction_data', 'household_key'),
        ('transaction_data', 'product_id')
    ) AS links(table_name, column_name)
    LEFT JOIN orphan_keys USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN rule = 'mailer_count' THEN 'NOTE'
            WHEN observed = 0 THEN 'PASS'
            WHEN rule = 'join_safe' THEN 'NOTE'
            ELSE 'FAIL' END AS status
FROM findings
