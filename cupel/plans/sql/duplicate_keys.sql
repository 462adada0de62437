SELECT cst_id, duplicate_count FROM dq_customer_id_unique WHERE layer = 'bronze'
