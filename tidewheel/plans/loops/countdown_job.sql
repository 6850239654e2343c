SELECT seq, v::BIGINT AS x, v - passes AS y, passes, v <= 100 AS finished
FROM (SELECT *, least(greatest(v, 1), 100)::BIGINT AS passes FROM readings WHERE v IS NOT NULL)
