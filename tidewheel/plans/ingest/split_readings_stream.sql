SELECT CASE WHEN v > 50 THEN 'above' ELSE 'rest' END AS name, seq, v::BIGINT AS v,
       v::BIGINT % 2 AS parity
FROM readings
