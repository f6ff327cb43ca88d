SELECT category, in_campaign,
       coalesce(display <> '0', false)::INT AS on_display,
       coalesce(mailer <> '0', false)::INT AS in_mailer,
       count(*) AS line_count,
       sum(sales_value)::DECIMAL(20, 2) AS spend,
       coalesce(sum(COLUMNS('_disc$')), 0)::DECIMAL(20, 2)
FROM labelled_sales
LEFT JOIN clean_causal_data USING (product_id, store_id, week_no)
GROUP BY ALL
