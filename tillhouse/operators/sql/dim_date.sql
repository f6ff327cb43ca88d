SELECT *,
       year(calendar_date)::INT AS year,
       quarter(calendar_date)::INT AS quarter,
       month(calendar_date)::INT AS month_number,
       monthname(calendar_date) AS month_name,
       (dayofweek(calendar_date) + 1)::INT AS day_of_week_number,
       dayname(calendar_date) AS day_name,
       (isodow(calendar_date) >= 6)::INT AS is_weekend,
       ((day_number + 6) // 7)::INT AS week_no
FROM calendar_seed
