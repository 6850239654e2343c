-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
WITH pairs AS (
    SELECT DISTINCT line_id,
           unnest(regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+')) AS word
    FROM text_lines
)
SELECT word, (place - 1) // 1000 AS block_no, count(*) AS n, min(line_id) AS first_line_id,
       string_agg(line_id, ', ' ORDER BY line_id) AS line_ids
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id) AS place FROM pairs)
GROUP BY ALL
