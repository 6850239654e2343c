WITH delays AS (
    SELECT unnest([0, 2500, 10000, 60000, 600000, 3600000])::BIGINT AS delay_ms
), records AS (
    SELECT v, epoch_us(time_bucket(INTERVAL '4 seconds', event_ts)) + 4000000 AS end_us,
           max(epoch_us(event_ts))
               OVER (ORDER BY seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_us
    FROM readings
    WHERE v IS NOT NULL AND event_ts IS NOT NULL
)
SELECT delay_ms, (SELECT count(*) FROM records) AS n, count(v) AS n_lost,
       coalesce(sum(v), 0)::BIGINT AS lost_total, count(DISTINCT end_us) AS n_windows
FROM delays LEFT JOIN records ON delay_ms * 1000 <= newest_us - end_us
GROUP BY delay_ms
