FROM clean_hh_demographic
UNION ALL
SELECT 'Unknown', 'U', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', household_key
FROM (SELECT household_key FROM clean_transactions
      EXCEPT
      SELECT household_key FROM clean_hh_demographic)
