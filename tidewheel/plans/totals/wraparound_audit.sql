WITH sums AS (
    SELECT feed_id, v::BIGINT % 2 AS parity, seq, v,
           sum(v) OVER (PARTITION BY feed_id, v % 2 ORDER BY seq ROWS UNBOUNDED PRECEDING)
               NOT BETWEEN -2147483648 AND 2147483647 AS is_wrong
    FROM readings
    WHERE v IS NOT NULL
)
SELECT feed_id, parity, sum(v)::BIGINT AS total,
       ((sum(v)::BIGINT + 2147483648) & 4294967295) - 2147483648 AS wrapped_total,
       count(*) FILTER (is_wrong) AS n_wrong, min(seq) FILTER (is_wrong) AS first_wrong_seq
FROM sums
GROUP BY feed_id, parity
