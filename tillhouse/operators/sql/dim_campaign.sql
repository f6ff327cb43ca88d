SELECT campaign AS campaign_id, description AS campaign_type, start_day, end_day,
       DATE '2019-12-31' + start_day AS start_date,
       DATE '2019-12-31' + end_day AS end_date,
       end_day::INT - start_day + 1 AS duration_days
FROM clean_campaign_desc
WHERE start_day BETWEEN 1 AND 719 AND end_day BETWEEN 1 AND 719
