WITH arrived AS (
    SELECT arrival_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    GROUP BY arrival_ts
)
SELECT epoch_us(time_bucket(INTERVAL '4 seconds', r.arrival_ts)) AS window_us,
       v::BIGINT % 2 AS parity, count(*) AS n, sum(v * coalesce(val, 2))::BIGINT AS total
FROM readings r ASOF LEFT JOIN arrived a ON r.arrival_ts >= a.arrival_ts
WHERE v IS NOT NULL
GROUP BY ALL
