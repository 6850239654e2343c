SELECT epoch_us(time_bucket(INTERVAL '30 seconds', arrival_ts)) AS window_us,
       v::BIGINT % 2 AS parity, count(*) AS n, string_agg(v, ', ' ORDER BY seq) AS vs
FROM readings
WHERE v IS NOT NULL
GROUP BY ALL
