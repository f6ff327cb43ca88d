SELECT * EXCLUDE is_reliable FROM household_day_lift WHERE is_reliable = 1
