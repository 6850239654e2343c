WITH issued AS (
    SELECT issued_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8' AND issued_ts IS NOT NULL
    GROUP BY issued_ts
)
SELECT seq, update_id, coalesce(val, 2) AS multiplier, v * coalesce(val, 2) AS score
FROM readings ASOF LEFT JOIN issued ON event_ts >= issued_ts
