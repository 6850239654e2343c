SELECT seq, epoch_us(event_ts) AS event_us, v::BIGINT AS v FROM readings
