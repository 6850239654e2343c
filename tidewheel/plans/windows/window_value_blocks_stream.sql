SELECT window_us, parity, block_no, count(*) AS n, string_agg(v, ', ' ORDER BY seq) AS vs
FROM (
    SELECT epoch_us(time_bucket(INTERVAL '30 seconds', arrival_ts)) AS window_us,
           v::BIGINT % 2 AS parity, seq, v,
           (row_number() OVER (PARTITION BY window_us, parity ORDER BY seq) - 1) // 100 AS block_no
    FROM readings
    WHERE v IS NOT NULL
)
GROUP BY ALL
