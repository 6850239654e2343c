-- DuckDB lowercases letter by letter, so U+0130 and the final sigma are spelled out first.
WITH lowered AS (
    SELECT doc_id, lang,
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                                '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM documents
)
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (
    SELECT doc_id, lang, unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}_]+')) AS word FROM lowered
)
GROUP BY ALL
