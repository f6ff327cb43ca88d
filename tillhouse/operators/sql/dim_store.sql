SELECT store_id FROM clean_transactions UNION SELECT store_id FROM clean_causal_data
