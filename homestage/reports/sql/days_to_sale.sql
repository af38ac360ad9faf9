-- with: wall_times
WITH firsts AS (
    SELECT listing_id, feed, market, price, wall_time::DATE AS day
    FROM listings LEFT JOIN wall_times ON text = if(feed = 'list-sold', last_update, list_date)
    QUALIFY row_number() OVER (PARTITION BY listing_id, feed ORDER BY batch_date, record_id) = 1
)
SELECT sale.market, count(*) AS sales, median(sale.day - offer.day) AS median_days,
       count(*) FILTER (sale.day - offer.day <= 30) AS within_30_days,
       median(sale.price / offer.price) FILTER (sale.price > 0 AND offer.price > 0) AS median_sale_to_ask
FROM firsts offer JOIN firsts sale USING (listing_id)
WHERE offer.feed = 'list-for-sale' AND sale.feed = 'list-sold' AND sale.day >= offer.day
GROUP BY sale.market
