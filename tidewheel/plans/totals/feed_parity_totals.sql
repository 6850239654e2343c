SELECT feed_id, v::BIGINT % 2 AS parity, count(*) AS n, sum(v)::BIGINT AS total,
       sum(v)::BIGINT + 10 AS seeded_total
FROM readings
WHERE v IS NOT NULL
GROUP BY ALL
