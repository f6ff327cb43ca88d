SELECT * EXCLUDE (file_name, line_no) FROM typed_sales WHERE file_name IS NULL
