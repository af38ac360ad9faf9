-- with: timed_properties
WITH points AS (
    SELECT DISTINCT listing_id, update_time, price FROM timed_properties
    WHERE listing_id IS NOT NULL AND price > 0 AND update_time IS NOT NULL
), steps AS (
    SELECT * FROM points
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY listing_id ORDER BY update_time, price)
)
SELECT listing_id, (row_number() OVER by_time)::INT AS step, update_time, price,
       lag(price) OVER by_time AS previous_price, price / previous_price AS change_ratio,
       first_value(price) OVER by_time AS first_price
FROM steps
WINDOW by_time AS (PARTITION BY listing_id ORDER BY update_time, price)
