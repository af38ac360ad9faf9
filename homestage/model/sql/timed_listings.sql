-- Listings with their update time and their batch's cutoff.
-- with: wall_times
SELECT l.*, w.wall_time AS update_time,
       (SELECT max(started_at) FROM load_runs r
        WHERE r.outcome = 'success' AND r.batch_date < l.batch_date) AS cutoff
FROM listings l LEFT JOIN wall_times w ON w.text = l.last_update
