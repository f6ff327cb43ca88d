WITH profiles(table_name, column_name, profile) AS (
    SELECT 'campaign_desc', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_campaign_desc) ON COLUMNS(*))
    UNION ALL
    SELECT 'campaign_table', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_campaign_table) ON COLUMNS(*))
    UNION ALL
    SELECT 'causal_data', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_causal_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'coupon', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_coupon) ON COLUMNS(*))
    UNION ALL
    SELECT 'coupon_redempt', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_coupon_redempt) ON COLUMNS(*))
    UNION ALL
    SELECT 'hh_demographic', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM add_unknown_households) ON COLUMNS(*))
    UNION ALL
    SELECT 'product', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_product) ON COLUMNS(*))
    UNION ALL
    SELECT 'transaction_data', * FROM (UNPIVOT (
        SELECT {type: typeof(min(COLUMNS(*))), rows: count(*), filled: count(COLUMNS(*))}
        FROM clean_transactions) ON COLUMNS(*))
)
SELECT table_name, column_name,
       replace(replace(lower(profile.type), 'integer', 'int'), 'varchar', 'string') AS data_type,
       profile.rows AS row_count, profile.filled AS non_null_count
FROM profiles
