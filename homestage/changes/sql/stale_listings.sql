WITH last AS (
    SELECT * FROM listings
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT listing_id, property_id, market, feed, price, batch_date AS last_seen,
       ((SELECT max(batch_date) FROM listings) - batch_date)::INT AS days_unseen,
       EXISTS (FROM listings o WHERE o.property_id = l.property_id AND o.listing_id <> l.listing_id
                                 AND o.batch_date > l.batch_date) AS relisted
FROM last l
WHERE days_unseen > 30
  AND NOT EXISTS (FROM listings s WHERE s.listing_id = l.listing_id AND s.feed = 'list-sold')
