-- with: timed_listings
WITH accepted AS (
    SELECT record_id, listing_id, batch_date, update_time, price
    FROM timed_listings
    WHERE listing_id IS NOT NULL AND price > 0 AND update_time IS NOT NULL
    QUALIFY coalesce(update_time > max(update_time) OVER (
        PARTITION BY listing_id ORDER BY batch_date, update_time, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT record_id, listing_id, batch_date, update_time,
       lag(price) OVER (PARTITION BY listing_id ORDER BY update_time) AS old_price, price AS new_price,
       if(price < old_price, 'cut', 'raise') AS direction
FROM accepted
QUALIFY price <> old_price
