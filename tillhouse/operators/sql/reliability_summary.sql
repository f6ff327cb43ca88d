SELECT count(*) AS total_pairs,
       count(*) FILTER (is_reliable = 1) AS reliable_pairs,
       count(*) FILTER (is_reliable = 0) AS dropped_pairs
FROM household_day_lift
