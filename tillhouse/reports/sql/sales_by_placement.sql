SELECT display, mailer,
       count(DISTINCT placement) AS placement_count,
       count(DISTINCT placement) FILTER (basket_id IS NOT NULL) AS selling_placements,
       count(basket_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS spend
FROM (SELECT *, row_number() OVER () AS placement FROM clean_causal_data)
FULL JOIN clean_transactions USING (product_id, store_id, week_no)
GROUP BY ALL
