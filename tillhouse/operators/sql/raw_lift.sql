SELECT household_key, category,
       sum(sales_value * (1 - in_campaign))::DECIMAL(20, 2) AS baseline_spend,
       sum(sales_value * in_campaign)::DECIMAL(20, 2) AS campaign_spend,
       sum(sales_value * (2 * in_campaign - 1))::DECIMAL(20, 2) AS lift
FROM labelled_sales
WHERE category IS NOT NULL
GROUP BY ALL
