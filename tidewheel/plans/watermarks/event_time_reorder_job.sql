WITH RECURSIVE records AS MATERIALIZED (
    SELECT DISTINCT seq, run_id, v::BIGINT AS v, epoch_us(event_ts) AS event_us FROM readings
), marks(run_id, seq, mark_us) AS (
    SELECT run_id, min(seq), arg_min(event_us, seq)
    FROM records WHERE event_us IS NOT NULL GROUP BY run_id
    UNION ALL
    SELECT run_id, min(r.seq), arg_min(event_us, r.seq)
    FROM marks m JOIN records r USING (run_id)
    WHERE r.seq > m.seq AND event_us >= mark_us + 2500000
    GROUP BY run_id
), judged AS (
    SELECT r.*, min(m.seq) FILTER (mark_us >= event_us) AS reached_by,
           CASE WHEN any_value(event_us) IS NULL THEN 'unstamped'
                WHEN bool_or(m.seq < r.seq AND mark_us > event_us) THEN 'late'
                WHEN reached_by IS NOT NULL THEN 'released' ELSE 'held' END AS status
    FROM records r LEFT JOIN marks m USING (run_id)
    GROUP BY r.seq, r.run_id, v, event_us
)
SELECT seq, run_id, v, status,
       CASE WHEN status = 'released'
            THEN row_number() OVER (PARTITION BY run_id, status ORDER BY event_us, seq)
       END AS release_no,
       CASE WHEN status = 'released' THEN greatest(seq, reached_by) END AS released_by
FROM judged
