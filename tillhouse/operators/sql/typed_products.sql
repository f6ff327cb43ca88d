-- The usable rows of the main feed, which have no file name, and of the deliveries.
WITH digits AS (
    SELECT file_name, line_no,
           regexp_extract(COLUMNS('product_id|manufacturer'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1),
           trim(COLUMNS('department|brand|_desc$|size'), ' ')
    FROM (FROM product UNION ALL BY NAME FROM delivered_products)
), typed AS (
    SELECT * REPLACE (TRY_CAST(product_id AS BIGINT) AS product_id,
                      TRY_CAST(manufacturer AS INT) AS manufacturer),
           (upper(coalesce(commodity_desc, '')) IN ('', 'UNKNOWN'))::INT AS is_unknown_product
    FROM digits
)
SELECT * EXCLUDE curr_size_of_product, curr_size_of_product
FROM typed
WHERE COLUMNS('product_id|manufacturer') IS NOT NULL
