WITH arrived AS (
    SELECT arrival_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    GROUP BY arrival_ts
)
SELECT 'data' AS kind, seq AS id, v * coalesce(val, 2) AS result
FROM readings r ASOF LEFT JOIN arrived a ON r.arrival_ts >= a.arrival_ts
UNION ALL SELECT 'control', update_id, 999 FROM param_updates
