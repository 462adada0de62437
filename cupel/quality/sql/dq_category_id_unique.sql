SELECT key_value AS id, duplicate_count FROM dq_duplicate_keys WHERE check_id = '6.1'
