WITH RECURSIVE steps(pair_id, x, y, passes) AS (
    SELECT pair_id, x::BIGINT, y::BIGINT, 0::BIGINT FROM int_pairs WHERE y IS NOT NULL
    UNION ALL
    SELECT pair_id, x, CASE WHEN y % 2 = 0 THEN y // 2 ELSE 3 * y + 1 END, passes + 1
    FROM steps
    WHERE passes = 0 OR y > 1
)
SELECT pair_id, x, arg_max(y, passes) AS y, max(passes) AS passes, max(y) AS peak
FROM steps
GROUP BY pair_id, x
