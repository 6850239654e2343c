SELECT run_id, count(v) AS n,
       coalesce(string_agg(v, ', ' ORDER BY event_ts NULLS LAST, seq), '') AS vs
FROM readings
GROUP BY run_id
