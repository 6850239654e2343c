-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
WITH lines AS (
    SELECT line_id, regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+') AS words
    FROM (SELECT DISTINCT * FROM text_lines)
)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n
FROM (SELECT line_id, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word FROM lines)
