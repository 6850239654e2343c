WITH numbered AS (
    SELECT feed_id, v::BIGINT % 2 AS parity, seq, v,
           row_number() OVER (PARTITION BY feed_id, v % 2 ORDER BY seq) AS n
    FROM readings
    WHERE v IS NOT NULL
), saved AS (
    SELECT feed_id, parity, total AS opening
    FROM saved_state
    QUALIFY state_id = max(state_id) OVER (PARTITION BY feed_id, parity)
)
SELECT feed_id, parity, n, seq,
       coalesce(opening, 0)
           + (sum(v) OVER (PARTITION BY feed_id, parity ORDER BY n))::BIGINT AS total
FROM numbered LEFT JOIN saved USING (feed_id, parity)
