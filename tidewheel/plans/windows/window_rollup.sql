SELECT size_s, epoch_us(time_bucket(to_seconds(size_s), event_ts)) AS window_us,
       v::BIGINT % 2 AS parity,
       count(*) AS n, sum(v)::BIGINT AS total, sum(v)::BIGINT + 10 AS seeded_total
FROM (SELECT *, unnest([4, 60, 3600, 86400])::BIGINT AS size_s FROM readings)
WHERE v IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
