WITH arrived AS (
    SELECT arrival_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    GROUP BY arrival_ts
), issued AS (
    SELECT issued_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8' AND issued_ts IS NOT NULL
    GROUP BY issued_ts
)
SELECT seq, v * coalesce(a.val, 2) AS live_score, v * coalesce(i.val, 2) AS final_score,
       final_score - live_score AS delta
FROM (SELECT DISTINCT * FROM readings WHERE v IS NOT NULL AND event_ts IS NOT NULL) r
ASOF LEFT JOIN arrived a ON r.arrival_ts >= a.arrival_ts
ASOF LEFT JOIN issued i ON r.event_ts >= i.issued_ts
WHERE delta != 0
