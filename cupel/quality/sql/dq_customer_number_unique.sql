SELECT key_value AS cst_key, duplicate_count FROM dq_duplicate_keys WHERE check_id = '1.9'
