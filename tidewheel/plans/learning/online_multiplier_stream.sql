WITH examples AS (
    SELECT DISTINCT * FROM outcomes WHERE v IS NOT NULL AND isfinite(actual)
), sums AS (
    SELECT outcome_id, feed_id, v,
           list_reduce(list(v * actual) OVER earlier, lambda a, x: 0.99 * a + x) AS products,
           list_reduce(list(v::DOUBLE * v) OVER earlier, lambda a, x: 0.99 * a + x) AS squares
    FROM examples
    WINDOW earlier AS (
        PARTITION BY feed_id ORDER BY outcome_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT outcome_id, feed_id,
       (200 + coalesce(products, 0)) / (100 + coalesce(squares, 0)) AS multiplier,
       v * multiplier AS predicted
FROM sums
