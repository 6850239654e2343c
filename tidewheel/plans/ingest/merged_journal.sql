SELECT row_number() OVER (ORDER BY arrival_us, kind, id) AS entry_no, *
FROM (
    SELECT 'data' AS kind, seq AS id, epoch_us(arrival_ts) AS arrival_us, v::BIGINT AS i
    FROM readings
    UNION
    SELECT 'control', update_id, epoch_us(arrival_ts), val FROM param_updates
)
