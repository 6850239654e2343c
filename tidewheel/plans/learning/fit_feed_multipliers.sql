SELECT feed_id, count(*) FILTER (is_example) AS n,
       coalesce(sum(v * actual) FILTER (is_example)
                    / nullif(sum(v::DOUBLE * v) FILTER (is_example), 0), 2) AS multiplier
FROM (SELECT DISTINCT *, v IS NOT NULL AND isfinite(actual) AS is_example FROM outcomes)
GROUP BY feed_id
