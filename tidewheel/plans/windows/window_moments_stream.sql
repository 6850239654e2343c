SELECT feed_id, epoch_us(time_bucket(INTERVAL '1 hour', arrival_ts)) AS hour_us,
       count(*) AS n, avg(v) AS mean_v, var_pop(v) AS variance_v
FROM readings
WHERE v IS NOT NULL
GROUP BY ALL
