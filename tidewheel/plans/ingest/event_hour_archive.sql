SELECT epoch_us(time_bucket(INTERVAL '1 hour', event_ts)) AS hour_us,
       count(*) AS n,
       coalesce(sum(v), 0)::BIGINT AS total,
       count(DISTINCT time_bucket(INTERVAL '1 hour', arrival_ts)) AS n_loads,
       max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM readings)
GROUP BY ALL
