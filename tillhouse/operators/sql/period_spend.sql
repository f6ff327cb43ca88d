SELECT household_key, category, in_campaign,
       sum(sales_value)::DECIMAL(20, 2) AS total_spend, count(DISTINCT day) AS distinct_days
FROM labelled_sales
WHERE is_catalogued
GROUP BY ALL
