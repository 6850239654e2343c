-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
WITH tokens AS (
    SELECT line_id, epoch_us(arrival_ts) AS arrival_us,
           unnest(regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+')) AS word
    FROM text_lines
)
SELECT word,
       list(line_id ORDER BY line_id)[51] AS line_id,
       list(arrival_us ORDER BY line_id)[51] AS arrival_us,
       array_to_string(list(line_id ORDER BY line_id)[:51], ', ') AS history
FROM tokens
GROUP BY word
HAVING count(*) > 50
