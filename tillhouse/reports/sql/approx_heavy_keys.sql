SELECT key_name, key_value, count(*) AS line_estimate,
       (SELECT count(*) FROM clean_transactions) AS total_lines
FROM clean_transactions UNPIVOT (key_value FOR key_name IN (household_key, product_id, store_id))
GROUP BY key_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM clean_transactions)
