WITH keys(table_name, key, row_count, version_count) AS (
    SELECT 'campaign_desc', [campaign], count(*), count(DISTINCT whole)
    FROM clean_campaign_desc AS whole GROUP BY ALL
    UNION ALL
    SELECT 'campaign_table', [household_key, campaign], count(*), count(DISTINCT whole)
    FROM clean_campaign_table AS whole GROUP BY ALL
    UNION ALL
    SELECT 'hh_demographic', [household_key], count(*), count(DISTINCT whole)
    FROM add_unknown_households AS whole GROUP BY ALL
    UNION ALL
    SELECT 'product', [product_id], count(*), count(DISTINCT whole)
    FROM clean_product AS whole GROUP BY ALL
    UNION ALL
    SELECT 'transaction_data', [household_key, basket_id, product_id, day],
           count(*), count(DISTINCT whole)
    FROM clean_transactions AS whole GROUP BY ALL
)
SELECT table_name,
       array_to_string([coalesce(part::VARCHAR, '') FOR part IN key], '|') AS key_text,
       row_count, version_count
FROM keys
WHERE row_count > 1
