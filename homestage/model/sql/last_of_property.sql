-- The last record of each property across feeds.
SELECT * FROM listings
WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY batch_date DESC, record_id DESC) = 1
