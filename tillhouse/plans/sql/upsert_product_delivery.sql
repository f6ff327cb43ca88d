WITH latest AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM typed_products
    WHERE file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS action FROM clean_product ANTI JOIN latest USING (product_id)
UNION ALL
SELECT *, 'replaced' FROM latest SEMI JOIN clean_product USING (product_id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN clean_product USING (product_id)
