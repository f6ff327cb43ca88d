SELECT household_key, basket_id, day AS day_number, product_id, store_id, trans_time, week_no,
       quantity, sales_value, COLUMNS('_disc$')
FROM clean_transactions
LEFT JOIN dim_household USING (household_key)
LEFT JOIN dim_product USING (product_id)
