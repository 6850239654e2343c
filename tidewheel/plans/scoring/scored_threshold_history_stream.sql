WITH arrived AS (
    SELECT arrival_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8'
    GROUP BY arrival_ts
), scored AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY r.arrival_ts, seq) AS n, seq,
           v * coalesce(val, 2) AS score
    FROM readings r ASOF LEFT JOIN arrived a ON r.arrival_ts >= a.arrival_ts
    WHERE v IS NOT NULL
), lists AS (
    SELECT run_id, list(score ORDER BY n) AS scores FROM scored GROUP BY run_id
)
SELECT run_id, n, seq, score, array_to_string(scores[:n], ', ') AS history
FROM scored JOIN lists USING (run_id)
WHERE score > 500
