SELECT * EXCLUDE table_name FROM profile_tables WHERE table_name = 'transaction_data'
