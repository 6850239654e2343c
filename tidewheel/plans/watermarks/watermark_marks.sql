WITH RECURSIVE stamped AS MATERIALIZED (
    SELECT feed_id, seq, epoch_us(event_ts) AS event_us FROM readings WHERE event_ts IS NOT NULL
), marks(feed_id, mark_no, seq, mark_us) AS (
    SELECT feed_id, 1::BIGINT, min(seq), arg_min(event_us, seq) FROM stamped GROUP BY feed_id
    UNION ALL
    SELECT m.feed_id, m.mark_no + 1, min(s.seq), arg_min(s.event_us, s.seq)
    FROM marks m
    JOIN stamped s ON s.feed_id IS NOT DISTINCT FROM m.feed_id
    WHERE s.seq > m.seq AND s.event_us >= m.mark_us + 2500000
    GROUP BY ALL
)
SELECT * FROM marks
