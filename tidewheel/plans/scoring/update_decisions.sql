SELECT update_id, val::BIGINT AS val, accepted,
       coalesce(last(CASE WHEN accepted THEN val END IGNORE NULLS)
                    OVER (ORDER BY arrival_ts, update_id), 2)::BIGINT AS multiplier
FROM (
    SELECT DISTINCT *, val IS NOT NULL AND md5('42:' || update_id) >= '8' AS accepted
    FROM param_updates
)
