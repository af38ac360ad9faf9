-- with: timed_listings
SELECT listing_id, update_time, min(batch_date) AS first_batch, first(l.cutoff ORDER BY batch_date) AS cutoff,
       (first_batch - update_time::DATE)::INT AS days_late, count(*) AS deliveries
FROM timed_listings l
WHERE listing_id IS NOT NULL AND update_time IS NOT NULL
GROUP BY listing_id, update_time
HAVING NOT bool_or(l.cutoff IS NULL OR update_time > l.cutoff)
