SELECT file_name, line_no,
       f[1] AS household_key, f[2] AS basket_id, f[3] AS day, f[4] AS product_id,
       f[5] AS quantity, f[6] AS sales_value, f[7] AS store_id, f[8] AS retail_disc,
       f[9] AS trans_time, f[10] AS week_no, f[11] AS coupon_disc, f[12] AS coupon_match_disc
FROM delivered_fields
WHERE feed = 'transaction_data' AND len(f) = 12
