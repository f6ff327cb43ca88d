SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM typed_products WHERE file_name IS NULL
