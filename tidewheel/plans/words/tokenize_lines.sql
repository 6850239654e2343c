-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
SELECT line_id, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word
FROM (
    SELECT line_id, regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+') AS words
    FROM text_lines
)
