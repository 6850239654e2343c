SELECT seq, v::BIGINT % 2 AS parity, v::BIGINT AS v,
       (sum(v) OVER (PARTITION BY v % 2 ORDER BY seq ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM readings
WHERE v IS NOT NULL
