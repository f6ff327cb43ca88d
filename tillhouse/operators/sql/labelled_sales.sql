-- Flagged lines, once for each catalogue row of their product, or once if it has none.
SELECT sales.*, department, commodity_desc AS category, manufacturer IS NOT NULL AS is_catalogued
FROM flagged_sales AS sales
LEFT JOIN clean_product USING (product_id)
