SELECT *
FROM (
    SELECT 'purchase' AS row_kind, household_key, day, category, sales_value, in_campaign
    FROM labelled_sales
    UNION ALL BY NAME
    SELECT 'window' AS row_kind, * EXCLUDE span_days FROM exposure_windows
)
WHERE household_key = (
    SELECT min(household_key)
    FROM clean_transactions SEMI JOIN exposure_windows USING (household_key)
)
