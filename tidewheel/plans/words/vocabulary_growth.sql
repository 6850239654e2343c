-- DuckDB lowercases U+0130 to a bare i; full lowercasing adds a mark, which ends the word.
WITH lines AS (
    SELECT epoch_us(time_bucket(INTERVAL '1 minute', arrival_ts)) AS minute_us,
           regexp_extract_all(lower(replace(line_text, 'İ', 'i ')), '[a-z0-9_]+') AS words
    FROM text_lines
), debuts AS (
    SELECT min(minute_us) AS minute_us
    FROM (SELECT minute_us, unnest(words) AS word FROM lines)
    GROUP BY word
), minutes AS (
    SELECT minute_us, coalesce(sum(len(words)), 0)::BIGINT AS n_words,
           (SELECT count(*) FROM debuts WHERE debuts.minute_us = lines.minute_us) AS n_new
    FROM lines
    GROUP BY minute_us
)
SELECT *,
       (sum(n_words) OVER (ORDER BY minute_us))::BIGINT AS words_so_far,
       (sum(n_new) OVER (ORDER BY minute_us))::BIGINT AS vocabulary
FROM minutes
