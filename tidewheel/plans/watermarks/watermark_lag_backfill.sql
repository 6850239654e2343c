WITH records AS (
    SELECT *, time_bucket(INTERVAL '2500 milliseconds', arrival_ts) AS period FROM readings
), watermarks AS (
    SELECT period,
           max(max(epoch_us(event_ts))) OVER (
               ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_us
    FROM records GROUP BY period
)
SELECT seq, watermark_us, epoch_us(arrival_ts) - watermark_us AS lag_us,
       coalesce(epoch_us(event_ts) < watermark_us, false) AS late
FROM records JOIN watermarks USING (period)
