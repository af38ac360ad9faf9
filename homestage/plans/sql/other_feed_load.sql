SELECT user_id, event_type, event_id, ts, value, props, if(ts > TIMESTAMP '2024-01-15', 2, 1) AS run
FROM events
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1
