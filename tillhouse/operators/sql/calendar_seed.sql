SELECT n::SMALLINT AS day_number, DATE '2019-12-31' + n::INT AS calendar_date
FROM generate_series(1, 719) AS days(n)
