WITH numbered AS (
    SELECT v::BIGINT % 2 AS parity, row_number() OVER (PARTITION BY v % 2 ORDER BY seq) AS n, seq, v
    FROM readings
    WHERE v IS NOT NULL
)
SELECT parity, n, seq,
       string_agg(v, ', ') OVER (PARTITION BY parity ORDER BY n ROWS 19 PRECEDING) AS history
FROM numbered
QUALIFY v > 50
