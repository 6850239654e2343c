SELECT v::BIGINT % 2 AS parity, count(*) AS n, sum(v)::BIGINT AS total
FROM readings
WHERE v IS NOT NULL
GROUP BY ALL
