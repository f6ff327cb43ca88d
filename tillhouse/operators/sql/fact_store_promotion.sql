SELECT product_id, store_id, week_no,
       if(week_no BETWEEN 1 AND 103, DATE '2019-12-31' + (7 * week_no::INT - 6), NULL)
           AS week_start_date,
       if(week_no BETWEEN 1 AND 103, DATE '2019-12-31' + least(7 * week_no::INT, 719), NULL)
           AS week_end_date,
       display AS display_code, mailer AS mailer_code, is_unknown_mailer_code
FROM clean_causal_data
