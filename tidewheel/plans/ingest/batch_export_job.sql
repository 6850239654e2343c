SELECT seq, feed_id, run_id, epoch_us(event_ts) AS event_us, epoch_us(arrival_ts) AS arrival_us,
       v::BIGINT AS v
FROM readings
