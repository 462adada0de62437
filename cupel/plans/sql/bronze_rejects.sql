SELECT file_path, line_no, delivery_date, feed, verdict AS reason, line_text
FROM judged_lines
WHERE verdict NOT IN ('accepted', 'skipped')
