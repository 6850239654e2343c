WITH halfway AS (
    SELECT (min(epoch_us(arrival_ts)) + max(epoch_us(arrival_ts))) // 2 FROM readings
), models AS (
    SELECT model_version, feed_id, sum(v * actual) / nullif(sum(v::DOUBLE * v), 0) AS multiplier
    FROM (SELECT DISTINCT * FROM outcomes WHERE v IS NOT NULL AND isfinite(actual)),
         range(2) AS versions(model_version)
    WHERE model_version = 1 OR epoch_us(arrival_ts) <= (FROM halfway)
    GROUP BY ALL
)
SELECT seq, r.feed_id, v::BIGINT AS v, v * coalesce(multiplier, 2) AS score, r.model_version
FROM (SELECT *, (epoch_us(arrival_ts) > (FROM halfway))::BIGINT AS model_version FROM readings) r
LEFT JOIN models m ON r.model_version = m.model_version AND r.feed_id IS NOT DISTINCT FROM m.feed_id
