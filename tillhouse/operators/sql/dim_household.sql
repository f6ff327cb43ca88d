SELECT household_key,
       * EXCLUDE household_key RENAME (marital_status_group AS marital_status),
       coalesce(upper(age_group) = 'UNKNOWN', false)::INT AS is_unknown_household
FROM add_unknown_households
