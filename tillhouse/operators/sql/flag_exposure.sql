SELECT household_key, basket_id, day, product_id, sales_value, in_campaign FROM flagged_sales
