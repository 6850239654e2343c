-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
WITH tokens AS (
    SELECT epoch_us(time_bucket(INTERVAL '10 minutes', arrival_ts)) AS window_us,
           unnest(regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+')) AS word
    FROM text_lines
)
SELECT window_us, row_number() OVER (PARTITION BY window_us ORDER BY n DESC, word) AS place, word, n
FROM (SELECT window_us, word, count(*) AS n FROM tokens GROUP BY ALL)
QUALIFY place <= 20
