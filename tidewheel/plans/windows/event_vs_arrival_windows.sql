WITH records AS (
    SELECT v, v::BIGINT % 2 AS parity,
           epoch_us(time_bucket(INTERVAL '4 seconds', event_ts)) AS by_event,
           epoch_us(time_bucket(INTERVAL '4 seconds', arrival_ts)) AS by_arrival
    FROM readings
    WHERE v IS NOT NULL AND event_ts IS NOT NULL
), e AS (
    SELECT by_event AS window_us, parity, count(*) AS n, sum(v)::BIGINT AS total,
           count(*) FILTER (by_event = by_arrival) AS both_n
    FROM records GROUP BY ALL
), a AS (
    SELECT by_arrival AS window_us, parity, count(*) AS n, sum(v)::BIGINT AS total
    FROM records GROUP BY ALL
)
SELECT window_us, parity, coalesce(e.n, 0) AS event_n, coalesce(e.total, 0) AS event_total,
       coalesce(a.n, 0) AS arrival_n, coalesce(a.total, 0) AS arrival_total,
       coalesce(both_n, 0) AS both_n
FROM e FULL JOIN a USING (window_us, parity)
