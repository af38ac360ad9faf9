-- with: timed_listings
SELECT listing_id, record_id, property_id, feed, prop_status, price, update_time,
       count(*) OVER (PARTITION BY listing_id) AS deliveries
FROM timed_listings
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY update_time DESC NULLS LAST, record_id DESC) = 1
