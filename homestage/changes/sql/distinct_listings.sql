-- with: listing_contents
SELECT content_id AS record_id, property_id, last_update, count(*) AS deliveries,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM listings JOIN listing_contents USING (record_id)
GROUP BY content_id, property_id, last_update
