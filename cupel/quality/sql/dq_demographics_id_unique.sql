SELECT key_value AS cid, duplicate_count FROM dq_duplicate_keys WHERE check_id = '4.2'
