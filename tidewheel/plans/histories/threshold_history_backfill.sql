WITH numbered AS (
    SELECT run_id, v::BIGINT % 2 AS parity, seq, v,
           row_number() OVER (PARTITION BY run_id, v % 2 ORDER BY seq) AS n
    FROM readings
    WHERE v IS NOT NULL
), lists AS (
    SELECT run_id, parity, list(v ORDER BY n) AS vs FROM numbered GROUP BY ALL
)
SELECT run_id, parity, n, seq, array_to_string(vs[:n], ', ') AS history
FROM numbered JOIN lists USING (run_id, parity)
WHERE v > 50
