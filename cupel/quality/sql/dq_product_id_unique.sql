SELECT key_value::BIGINT AS prd_id, duplicate_count FROM dq_duplicate_keys WHERE check_id = '2.1'
