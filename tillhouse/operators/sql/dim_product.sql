SELECT product_id, department, COLUMNS('_desc$'), manufacturer, brand, curr_size_of_product,
       is_unknown_product
FROM clean_product
