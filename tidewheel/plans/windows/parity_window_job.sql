WITH records AS (
    SELECT epoch_us(time_bucket(INTERVAL '4 seconds', arrival_ts)) AS window_us,
           v::BIGINT % 2 AS parity, seq, v::BIGINT AS v
    FROM readings
    WHERE v IS NOT NULL
), windows AS (
    SELECT window_us, parity, sum(v)::BIGINT AS total, string_agg(v, ', ' ORDER BY seq) AS vs
    FROM records GROUP BY ALL
)
SELECT 'src' AS name, window_us, parity, v AS i, NULL::VARCHAR AS vs FROM records
UNION ALL SELECT 'sum', window_us, parity, total, NULL FROM windows
UNION ALL SELECT 'sum2', window_us, parity, total + 10, NULL FROM windows
UNION ALL SELECT 'all', window_us, parity, NULL, vs FROM windows
