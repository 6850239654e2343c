SELECT seq, r.feed_id, v::BIGINT AS v,
       CASE WHEN f.feed_id IS NULL THEN 'unknown_feed'
            WHEN v IS NULL THEN 'no_value'
            WHEN v < 0 OR v >= coalesce(value_bound, 100) THEN 'out_of_range'
            WHEN event_ts IS NULL THEN 'no_time'
            ELSE 'ok' END AS verdict
FROM readings r LEFT JOIN feeds f ON r.feed_id = f.feed_id
