WITH multipliers AS (
    SELECT feed_id, arrival_ts, arg_max(val, change_id)::BIGINT AS setting
    FROM feed_params WHERE val IS NOT NULL GROUP BY ALL
), thresholds AS (
    SELECT feed_id, arrival_ts, arg_max(threshold, change_id)::BIGINT AS setting
    FROM feed_params WHERE threshold IS NOT NULL GROUP BY ALL
)
SELECT seq, r.feed_id, coalesce(m.setting, 2) AS multiplier, coalesce(t.setting, 50) AS threshold,
       v * multiplier AS score, coalesce(score > threshold, false) AS alert
FROM readings r
ASOF LEFT JOIN multipliers m ON r.feed_id = m.feed_id AND r.arrival_ts >= m.arrival_ts
ASOF LEFT JOIN thresholds t ON r.feed_id = t.feed_id AND r.arrival_ts >= t.arrival_ts
