SELECT seq, v::BIGINT % 2 AS parity, v::BIGINT AS x, x - least(greatest(x, 1), 100) AS y,
       x <= 100 AS finished
FROM readings
WHERE v IS NOT NULL
