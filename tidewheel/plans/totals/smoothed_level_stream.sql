-- Values more than 600 records back weigh less than 1e-27, which a double cannot show.
WITH numbered AS (
    SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY seq) AS n, seq, v::DOUBLE AS v
    FROM readings
    WHERE v IS NOT NULL
)
SELECT feed_id, n, seq,
       list_reduce(
           list(v) OVER (PARTITION BY feed_id ORDER BY n ROWS 600 PRECEDING),
           lambda level, x: 0.9 * level + 0.1 * x
       ) AS smoothed
FROM numbered
