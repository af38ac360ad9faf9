-- with: wall_times
SELECT record_id, wall_time, wall_time - to_minutes(offset_minutes) AS utc_time,
       CASE WHEN last_update IS NULL THEN 'missing'
            WHEN wall_time IS NULL THEN 'unreadable' ELSE 'ok' END AS verdict
FROM listings LEFT JOIN wall_times ON text = last_update
