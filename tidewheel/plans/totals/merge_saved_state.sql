WITH saved AS (
    SELECT feed_id, parity, state_id, total, list_filter(history, lambda x: x IS NOT NULL) AS vs
    FROM saved_state
    QUALIFY state_id = max(state_id) OVER (PARTITION BY feed_id, parity)
), added AS (
    SELECT feed_id, v % 2 AS parity, sum(v)::BIGINT AS total, list(v ORDER BY seq) AS vs
    FROM readings
    WHERE v IS NOT NULL AND feed_id IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT feed_id, parity::BIGINT AS parity,
           CASE WHEN state_id IS NULL THEN 'inserted' WHEN added.vs IS NULL THEN 'kept'
                ELSE 'updated' END AS merge_action,
           coalesce(saved.total, 0) + coalesce(added.total, 0) AS total,
           coalesce(saved.vs, []) || coalesce(added.vs, []) AS history
    FROM saved FULL JOIN added USING (feed_id, parity)
)
SELECT feed_id, parity, merge_action, total, len(history) AS n,
       coalesce(array_to_string(history[greatest(len(history) - 19, 1):], ', '), '') AS recent
FROM merged
