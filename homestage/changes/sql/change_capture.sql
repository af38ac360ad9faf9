-- with: listing_contents
SELECT record_id, property_id, batch_date, lag(record_id) OVER arrival AS previous_record_id,
       CASE WHEN previous_record_id IS NULL THEN 'new'
            WHEN content_id = lag(content_id) OVER arrival THEN 'unchanged' ELSE 'changed' END AS change
FROM listings JOIN listing_contents USING (record_id)
WHERE property_id IS NOT NULL
WINDOW arrival AS (PARTITION BY property_id ORDER BY batch_date, record_id)
