SELECT v::BIGINT % 2 AS parity, pass_no, count(*) AS n_entered,
       count(*) FILTER (v <= pass_no) AS n_exited, count(*) FILTER (v > pass_no) AS n_fed_back
FROM (
    SELECT v, unnest(generate_series(1, least(greatest(v, 1), 100))) AS pass_no
    FROM readings
    WHERE v IS NOT NULL
)
GROUP BY ALL
