SELECT seq, v::BIGINT % 2 AS parity, v::BIGINT AS v,
       (sum(v) OVER (PARTITION BY v % 2 ORDER BY event_ts NULLS LAST, seq))::BIGINT AS total
FROM (SELECT DISTINCT * FROM readings WHERE v IS NOT NULL)
