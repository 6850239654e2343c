-- A group ends at the first record whose running sum is more than 500 above the last group's end.
WITH RECURSIVE numbered AS (
    SELECT feed_id, seq, v, row_number() OVER (PARTITION BY feed_id ORDER BY seq) AS place
    FROM readings
    WHERE v IS NOT NULL
), sums AS MATERIALIZED (
    SELECT *, (sum(v) OVER (PARTITION BY feed_id ORDER BY place))::BIGINT AS level FROM numbered
), groups(feed_id, group_no, first_place, last_place, level, total) AS (
    SELECT DISTINCT feed_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM sums
    UNION ALL
    SELECT g.feed_id, g.group_no + 1, g.last_place + 1, min(s.place), arg_min(s.level, s.place),
           arg_min(s.level - g.level, s.place)
    FROM groups g
    JOIN sums s ON s.feed_id IS NOT DISTINCT FROM g.feed_id
    WHERE s.place > g.last_place AND s.level - g.level > 500
    GROUP BY ALL
)
SELECT g.feed_id, group_no, a.seq AS first_seq, b.seq AS last_seq,
       last_place - first_place + 1 AS n, total
FROM groups g
JOIN sums a ON a.feed_id IS NOT DISTINCT FROM g.feed_id AND a.place = first_place
JOIN sums b ON b.feed_id IS NOT DISTINCT FROM g.feed_id AND b.place = last_place
