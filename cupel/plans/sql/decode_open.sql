SELECT gen, new_gen AS cleaned, count(*) AS row_count FROM repaired_demographics GROUP BY ALL
