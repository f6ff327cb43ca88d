WITH digits AS (
    SELECT description, regexp_extract(COLUMNS('campaign|_day$'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
    FROM campaign_desc
), typed AS (
    SELECT trim(description, ' ') AS description, TRY_CAST(COLUMNS('campaign|_day$') AS SMALLINT)
    FROM digits
)
SELECT DISTINCT * FROM typed WHERE campaign IS NOT NULL
