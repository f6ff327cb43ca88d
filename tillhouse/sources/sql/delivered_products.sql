SELECT file_name, line_no,
       f[1] AS product_id, f[2] AS manufacturer, f[3] AS department, f[4] AS brand,
       f[5] AS commodity_desc, f[6] AS sub_commodity_desc, f[7] AS curr_size_of_product
FROM delivered_fields
WHERE feed = 'product' AND len(f) = 7
