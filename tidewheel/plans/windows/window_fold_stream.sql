SELECT epoch_us(time_bucket(INTERVAL '4 seconds', arrival_ts)) AS window_us,
       v::BIGINT % 2 AS parity, (10 + sum(v))::BIGINT AS seeded_total,
       printf('%08x', list_reduce(
           list(v::BIGINT ORDER BY arrival_ts, seq),
           lambda acc, x: ((acc * acc + x) % 1000000007 + 1000000007) % 1000000007,
           10::BIGINT
       )) AS digest
FROM readings
WHERE v IS NOT NULL
GROUP BY window_us, parity
