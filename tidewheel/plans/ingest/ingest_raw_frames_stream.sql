WITH trimmed AS (
    SELECT frame_id, feed_id, trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS frame
    FROM raw_frames
), judged AS (
    SELECT *,
           CASE WHEN coalesce(frame, '') = '' THEN 'empty'
                WHEN NOT regexp_full_match(frame, '[0-9]{1,13},-?[0-9]+') THEN 'malformed'
                WHEN try_cast(split_part(frame, ',', 2) AS INTEGER) IS NULL THEN 'overflow'
                ELSE 'ok' END AS status
    FROM trimmed
)
SELECT frame_id, feed_id, status,
       CASE WHEN status = 'ok' THEN split_part(frame, ',', 1)::BIGINT * 1000 END AS event_us,
       CASE WHEN status = 'ok' THEN split_part(frame, ',', 2)::BIGINT END AS v
FROM judged
