SELECT * FROM clean_product
