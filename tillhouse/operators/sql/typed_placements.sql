WITH digits AS (
    SELECT regexp_extract(COLUMNS('_id$|week_no'), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1), display, mailer
    FROM causal_data
), typed AS (
    SELECT TRY_CAST(COLUMNS('_id$') AS BIGINT),
           TRY_CAST(week_no AS SMALLINT) AS week_no,
           trim(COLUMNS('display|mailer'), ' ')
    FROM digits
)
SELECT * FROM typed WHERE COLUMNS('_id$|week_no') IS NOT NULL
