-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
SELECT word, count(*) AS n, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (
    SELECT line_id,
           unnest(regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+')) AS word
    FROM text_lines
)
GROUP BY word
