-- with: timed_listings, timed_properties
WITH records AS (
    SELECT listing_id, update_time, batch_date, cutoff,
           batch_date IN (SELECT batch_date FROM load_runs WHERE outcome = 'success') AS ran
    FROM timed_listings
    WHERE listing_id IS NOT NULL AND update_time IS NOT NULL
), loaded AS (
    SELECT DISTINCT listing_id, update_time, true AS was_loaded
    FROM records WHERE ran AND (cutoff IS NULL OR update_time > cutoff)
    UNION
    SELECT listing_id, update_time, true FROM timed_properties
)
SELECT batch_date, count(*) AS versions, count(*) - count(was_loaded) AS never_loaded
FROM (SELECT DISTINCT batch_date, listing_id, update_time FROM records WHERE NOT ran)
LEFT JOIN loaded USING (listing_id, update_time)
GROUP BY batch_date
