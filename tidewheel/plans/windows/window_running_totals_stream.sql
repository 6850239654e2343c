SELECT *, (sum(total) OVER (PARTITION BY parity ORDER BY window_us))::BIGINT AS running_total
FROM (
    SELECT epoch_us(time_bucket(INTERVAL '4 seconds', arrival_ts)) AS window_us,
           v::BIGINT % 2 AS parity, sum(v)::BIGINT AS total
    FROM readings
    WHERE v IS NOT NULL
    GROUP BY ALL
)
