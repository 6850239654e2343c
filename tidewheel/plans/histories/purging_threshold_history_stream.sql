SELECT feed_id, v::BIGINT % 2 AS parity, firing_no, max(seq) AS seq, count(*) AS n,
       string_agg(v, ', ' ORDER BY seq) AS history
FROM (
    SELECT *,
           1 + count(*) FILTER (v > 50) OVER (
               PARTITION BY feed_id, v % 2 ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS firing_no
    FROM readings
    WHERE v IS NOT NULL
)
GROUP BY ALL
HAVING max(v) > 50
