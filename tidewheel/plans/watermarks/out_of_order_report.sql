SELECT feed_id, count(*) AS n, count(*) FILTER (event_ts IS NULL) AS n_unstamped,
       count(*) FILTER (late_us > 0) AS n_late, max(late_us) FILTER (late_us > 0) AS max_late_us
FROM (
    SELECT *,
           max(epoch_us(event_ts)) OVER (
               PARTITION BY run_id ORDER BY seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) - epoch_us(event_ts) AS late_us
    FROM readings
)
GROUP BY feed_id
