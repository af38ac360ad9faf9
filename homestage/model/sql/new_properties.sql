-- The winning candidate of each property key.
-- with: property_candidates
SELECT * EXCLUDE (merge_key, standing, batch_date, record_id, update_time)
FROM property_candidates
QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY standing) = 1
