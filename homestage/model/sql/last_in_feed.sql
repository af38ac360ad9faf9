-- The last record of each property in each feed.
SELECT * FROM listings
WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, property_id ORDER BY batch_date DESC, record_id DESC) = 1
