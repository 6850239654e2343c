WITH records AS (
    SELECT time_bucket(INTERVAL '1 hour', arrival_ts) AS delivery, epoch_us(event_ts) AS event_us,
           epoch_us(time_bucket(INTERVAL '4 seconds', event_ts)) AS window_us, v
    FROM readings
    WHERE v IS NOT NULL AND event_ts IS NOT NULL
), watermarks AS (
    SELECT delivery,
           max(max(event_us)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_us
    FROM records GROUP BY delivery
)
SELECT window_us, v::BIGINT % 2 AS parity, count(*) AS n, sum(v)::BIGINT AS total
FROM records JOIN watermarks USING (delivery)
WHERE (watermark_us IS NULL OR window_us + 4000000 > watermark_us)
  AND window_us + 4000000 <= (SELECT max(event_us) FROM records)
GROUP BY ALL
