SELECT seq, v::BIGINT AS x, v - passes AS y, passes, v > 100 AS resumed
FROM (SELECT *, greatest(v, 1)::BIGINT AS passes FROM readings WHERE v IS NOT NULL)
