WITH RECURSIVE records AS MATERIALIZED (
    SELECT run_id, v::BIGINT % 2 AS parity, seq, v,
           epoch_us(event_ts) AS event_us, epoch_us(arrival_ts) AS arrival_us,
           row_number() OVER (PARTITION BY run_id ORDER BY seq) AS place
    FROM readings
    WHERE v IS NOT NULL
), marks(run_id, place, mark_us) AS (
    SELECT run_id, min(place), arg_min(event_us, place)
    FROM records WHERE event_us IS NOT NULL GROUP BY run_id
    UNION ALL
    SELECT run_id, min(r.place), arg_min(event_us, r.place)
    FROM marks m JOIN records r USING (run_id)
    WHERE r.place > m.place AND event_us >= mark_us + 2500000
    GROUP BY run_id
)
SELECT r.run_id, parity, row_number() OVER so_far AS n, seq,
       mark_us AS watermark_us, arrival_us - mark_us AS lag_us,
       CASE WHEN v > 50 THEN string_agg(v, ', ') OVER so_far END AS history
FROM records r ASOF LEFT JOIN marks m ON r.run_id = m.run_id AND r.place > m.place
WINDOW so_far AS (PARTITION BY r.run_id, parity ORDER BY r.place)
