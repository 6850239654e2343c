WITH arrived AS (
    SELECT arrival_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    GROUP BY arrival_ts
), versions AS (
    SELECT update_id, val::BIGINT AS multiplier
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    UNION SELECT NULL, 2
), scored AS (
    SELECT update_id, v
    FROM readings r ASOF LEFT JOIN arrived a ON r.arrival_ts >= a.arrival_ts
)
SELECT u.update_id, multiplier, count(v) AS n, coalesce(sum(v), 0)::BIGINT AS total_v,
       total_v * multiplier AS total_score, total_score - 2 * total_v AS lift
FROM versions u LEFT JOIN scored s ON u.update_id IS NOT DISTINCT FROM s.update_id
GROUP BY u.update_id, multiplier
