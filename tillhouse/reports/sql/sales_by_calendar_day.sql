SELECT dim_date.*,
       count(basket_id) AS line_count,
       count(DISTINCT basket_id) AS basket_count,
       count(DISTINCT household_key) AS household_count,
       coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS spend
FROM dim_date
LEFT JOIN clean_transactions ON day = day_number
GROUP BY ALL
