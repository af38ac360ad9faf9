-- with: timed_listings
SELECT property_id, record_id, batch_date, feed, market, listing_id, prop_status, price, update_time,
       count(*) OVER (PARTITION BY property_id) AS deliveries
FROM timed_listings
WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY property_id ORDER BY update_time DESC NULLS LAST, batch_date DESC, record_id DESC) = 1
