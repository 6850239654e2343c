SELECT window_us, parity, sum(n)::BIGINT AS n, sum(total)::BIGINT AS total,
       arg_min(total, delivery)::BIGINT AS first_total, count(*) - 1 AS n_revisions
FROM (
    SELECT epoch_us(time_bucket(INTERVAL '4 seconds', event_ts)) AS window_us,
           v::BIGINT % 2 AS parity, time_bucket(INTERVAL '1 hour', arrival_ts) AS delivery,
           count(*) AS n, sum(v) AS total
    FROM readings
    WHERE v IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY window_us, parity
