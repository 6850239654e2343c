WITH gaps AS (
    SELECT run_id, v::BIGINT % 2 AS parity, epoch_us(arrival_ts) AS arrival_us, seq, v,
           arrival_us
               - lag(arrival_us) OVER (PARTITION BY run_id, parity ORDER BY arrival_us) AS gap
    FROM readings
    WHERE v IS NOT NULL
), stretches AS (
    SELECT *,
           count(*) FILTER (gap > 30000000)
               OVER (PARTITION BY run_id, parity ORDER BY arrival_us) AS stretch_no
    FROM gaps
)
SELECT run_id, parity, min(arrival_us) AS first_us, max(arrival_us) AS last_us, count(*) AS n,
       string_agg(v, ', ' ORDER BY arrival_us, seq) AS history
FROM stretches
GROUP BY run_id, parity, stretch_no
