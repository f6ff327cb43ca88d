WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'campaign_table', 'campaign', campaign::VARCHAR
    FROM clean_campaign_table ANTI JOIN clean_campaign_desc USING (campaign)
    UNION ALL
    SELECT 'campaign_table', 'household_key', household_key::VARCHAR
    FROM clean_campaign_table ANTI JOIN add_unknown_households USING (household_key)
    UNION ALL
    SELECT 'causal_data', 'product_id', product_id::VARCHAR
    FROM clean_causal_data ANTI JOIN clean_product USING (product_id)
    UNION ALL
    SELECT 'coupon', 'campaign', campaign::VARCHAR
    FROM clean_coupon ANTI JOIN clean_campaign_desc USING (campaign)
    UNION ALL
    SELECT 'coupon_redempt', 'campaign', campaign::VARCHAR
    FROM clean_coupon_redempt ANTI JOIN clean_campaign_desc USING (campaign)
    UNION ALL
    SELECT 'coupon_redempt', 'coupon_upc', coupon_upc::VARCHAR
    FROM clean_coupon_redempt ANTI JOIN clean_coupon USING (coupon_upc)
    UNION ALL
    SELECT 'coupon_redempt', 'household_key', household_key::VARCHAR
    FROM clean_coupon_redempt ANTI JOIN add_unknown_households USING (household_key)
    UNION ALL
    SELECT 'transaction_data', 'household_key', household_key::VARCHAR
    FROM clean_transactions ANTI JOIN add_unknown_households USING (household_key)
    UNION ALL
    SELECT 'transaction_data', 'product_id', product_id::VARCHAR
    FROM clean_transactions ANTI JOIN clean_product USING (product_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
