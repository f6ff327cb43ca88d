-- One row for each day on which a campaign targeted a household.
SELECT DISTINCT household_key, campaign,
       unnest(generate_series(start_day, end_day))::SMALLINT AS day
FROM exposure_windows
