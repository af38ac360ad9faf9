-- with: timed_listings
SELECT record_id, batch_date, feed, property_id, update_time, cutoff
FROM timed_listings
WHERE update_time IS NOT NULL AND (cutoff IS NULL OR update_time > cutoff)
