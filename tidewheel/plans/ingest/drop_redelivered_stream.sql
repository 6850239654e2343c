SELECT seq, feed_id, run_id, epoch_us(event_ts) AS event_us, v::BIGINT AS v
FROM (SELECT DISTINCT * FROM readings)
QUALIFY event_ts IS NULL OR seq = min(seq) OVER (PARTITION BY run_id, event_ts, v)
