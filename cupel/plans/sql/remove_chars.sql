SELECT cid, new_cid AS cleaned, count(*) AS row_count FROM repaired_locations GROUP BY ALL
