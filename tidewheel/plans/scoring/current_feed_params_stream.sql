SELECT feed_id,
       coalesce(last(val ORDER BY changed_us, change_id) FILTER (val IS NOT NULL), 2)::BIGINT
           AS multiplier,
       coalesce(last(threshold ORDER BY changed_us, change_id) FILTER (threshold IS NOT NULL), 50)
           ::BIGINT AS threshold,
       max(changed_us) AS changed_us
FROM (SELECT *, epoch_us(coalesce(issued_ts, arrival_ts)) AS changed_us FROM feed_params)
GROUP BY feed_id
