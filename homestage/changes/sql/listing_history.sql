WITH days AS (
    SELECT listing_id, batch_date, price, prop_status, office.id AS office_id,
           [price::TEXT, prop_status, office.id] AS state
    FROM listings
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, batch_date ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY batch_date)
)
SELECT listing_id, (row_number() OVER by_date)::INT AS version, price, prop_status, office_id,
       batch_date AS valid_from, lead(batch_date) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_date AS (PARTITION BY listing_id ORDER BY batch_date)
