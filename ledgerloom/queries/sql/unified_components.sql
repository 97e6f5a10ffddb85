SELECT * EXCLUDE (transaction_status, received_at, raw_amount, type_key, exact_key, wildcard_key) FROM components
