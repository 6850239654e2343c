SELECT seq, run_id, feed_id,
       CASE WHEN f.period_ms > 0 THEN f.period_ms ELSE 1000 END::BIGINT AS period_ms,
       lag(epoch_us(arrival_ts)) OVER (PARTITION BY run_id ORDER BY arrival_ts, seq) AS from_us,
       epoch_us(arrival_ts) AS to_us
FROM (SELECT DISTINCT * FROM readings) LEFT JOIN feeds f USING (feed_id)
QUALIFY to_us - from_us > 5000::BIGINT * CASE WHEN f.period_ms > 0 THEN f.period_ms ELSE 1000 END
