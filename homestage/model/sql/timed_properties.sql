-- Staged properties with their update time.
-- with: wall_times
SELECT p.*, w.wall_time AS update_time
FROM staged_properties p LEFT JOIN wall_times w ON w.text = p.last_update
