SELECT feed_id, v::BIGINT % 2 AS parity, count(*) AS n, count(*) FILTER (v > 50) AS n_firings,
       coalesce(sum(place) FILTER (v > 50), 0)::BIGINT AS n_emitted,
       count(*) - coalesce(max(place) FILTER (v > 50), 0) AS n_pending
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, v % 2 ORDER BY seq) AS place
    FROM readings
    WHERE v IS NOT NULL
)
GROUP BY ALL
