SELECT sales.*, department, commodity_desc, sub_commodity_desc
FROM clean_transactions AS sales
LEFT JOIN clean_product USING (product_id)
