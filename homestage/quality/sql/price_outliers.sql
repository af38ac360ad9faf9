WITH last AS (
    SELECT listing_id, market, feed, price, if(price > 0, price::DOUBLE, NULL) AS peer_price
    FROM listings
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY batch_date DESC, record_id DESC) = 1
)
SELECT listing_id, market, feed, price, median(peer_price) OVER peers AS median_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN count(peer_price) OVER peers < 5 THEN NULL
            WHEN price > 8 * median_price THEN 'too_high'
            WHEN price < median_price / 8 THEN 'too_low' END AS reason
FROM last
WINDOW peers AS (PARTITION BY market, feed)
QUALIFY reason IS NOT NULL
