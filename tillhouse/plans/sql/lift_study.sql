SELECT direction,
       row_number() OVER (
           PARTITION BY direction
           ORDER BY if(direction = 'top', -lift_per_day, lift_per_day), household_key, category
       )::INT AS position,
       * EXCLUDE direction
FROM (SELECT *, unnest(['top', 'bottom']) AS direction FROM reliable_lift)
QUALIFY position <= 10
