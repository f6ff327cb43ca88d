WITH digits AS (
    SELECT coupon_upc,
           regexp_extract(COLUMNS(* EXCLUDE coupon_upc), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
    FROM coupon_redempt
), typed AS (
    SELECT TRY_CAST(household_key AS BIGINT) AS household_key,
           TRY_CAST(day AS SMALLINT) AS day,
           trim(coupon_upc, ' ') AS coupon_upc,
           TRY_CAST(campaign AS SMALLINT) AS campaign
    FROM digits
)
SELECT DISTINCT * FROM typed WHERE COLUMNS(* EXCLUDE coupon_upc) IS NOT NULL
