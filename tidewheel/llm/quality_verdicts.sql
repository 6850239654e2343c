WITH split AS (
    SELECT doc_id, source,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, source, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeated,
           n_words < 50 OR 100 * n_repeated > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars
               OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM split LEFT JOIN repeated USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failed) AS n_failed
    FROM measures
    WHERE source IS NOT NULL
    GROUP BY source
), prior AS (
    SELECT mean, least(greatest(
        CASE WHEN variance > mean * (1 - mean) * noise AND noise < 1
             THEN (mean * (1 - mean) - variance) / (variance - mean * (1 - mean) * noise)
             ELSE 1000 END, 2), 1000) AS weight
    FROM (SELECT avg(n_failed / n) AS mean, var_pop(n_failed / n) AS variance, avg(1 / n) AS noise
          FROM hosts)
), verdicts AS (
    SELECT source, (n_failed + mean * weight) / (n + weight) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeated AS n_repeat_words,
       base_failed, NOT (base_failed OR coalesce(host_rate > 0.5, false)) AS kept,
       host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM measures LEFT JOIN verdicts USING (source)
