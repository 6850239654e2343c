SELECT conn_id, count(line_text) AS n_lines,
       string_agg(line_text, chr(10) ORDER BY line_id) AS transcript
FROM (SELECT DISTINCT * FROM text_lines)
GROUP BY conn_id
