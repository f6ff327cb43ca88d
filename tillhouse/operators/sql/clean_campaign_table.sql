WITH digits AS (
    SELECT description,
           regexp_extract(COLUMNS('household_key|campaign'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
    FROM campaign_table
), typed AS (
    SELECT trim(description, ' ') AS description,
           TRY_CAST(household_key AS BIGINT) AS household_key,
           TRY_CAST(campaign AS SMALLINT) AS campaign
    FROM digits
)
SELECT DISTINCT * FROM typed WHERE COLUMNS('household_key|campaign') IS NOT NULL
