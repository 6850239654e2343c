SELECT pair_id, pass_no, x::BIGINT AS x, start - pass_no AS y,
       CASE WHEN start - pass_no > 0 THEN 'again' ELSE 'done' END AS name
FROM (
    SELECT pair_id, x, y AS start, unnest(generate_series(1, least(greatest(y, 1), 100))) AS pass_no
    FROM int_pairs
    WHERE y IS NOT NULL
)
