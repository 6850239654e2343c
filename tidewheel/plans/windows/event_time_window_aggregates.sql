SELECT feed_id, v::BIGINT % 2 AS parity,
       epoch_us(time_bucket(INTERVAL '4 seconds', event_ts)) AS window_us,
       sum(v)::BIGINT AS total, sum(v)::BIGINT + 10 AS seeded_total,
       string_agg(v, ', ' ORDER BY seq) AS vs
FROM readings
WHERE v IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
