SELECT pair_id, x::BIGINT AS x, start - passes AS y, passes, (passes + 99) // 100 AS rounds,
       coalesce(start <= 1000, false) AS finished
FROM (
    SELECT pair_id, x, y AS start,
           CASE WHEN y IS NULL THEN 0 ELSE least(greatest(y, 1), 1000) END::BIGINT AS passes
    FROM int_pairs
)
