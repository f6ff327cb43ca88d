SELECT * FROM typed_sales WHERE file_name IS NOT NULL
