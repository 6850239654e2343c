WITH issued AS (
    SELECT issued_ts, max(update_id) AS update_id, arg_max(val, update_id)::BIGINT AS val
    FROM param_updates
    WHERE val IS NOT NULL AND md5('42:' || update_id) >= '8' AND issued_ts IS NOT NULL
    GROUP BY issued_ts
), versions AS (
    SELECT update_id, val AS multiplier, epoch_us(issued_ts) AS from_us FROM issued
    UNION ALL SELECT NULL, 2, NULL
)
SELECT row_number() OVER in_time - 1 AS version_no, *, lead(from_us) OVER in_time AS to_us
FROM versions
WINDOW in_time AS (ORDER BY from_us NULLS FIRST)
