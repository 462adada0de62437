SELECT feed, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f
FROM judged_lines
WHERE verdict = 'accepted' AND delivery_date = (SELECT max(delivery_date) FROM feed_lines)
