WITH digits AS (
    SELECT coupon_upc,
           regexp_extract(COLUMNS('product_id|campaign'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
    FROM coupon
), typed AS (
    SELECT trim(coupon_upc, ' ') AS coupon_upc,
           TRY_CAST(product_id AS BIGINT) AS product_id,
           TRY_CAST(campaign AS SMALLINT) AS campaign
    FROM digits
)
SELECT DISTINCT * FROM typed WHERE COLUMNS('product_id|campaign') IS NOT NULL
