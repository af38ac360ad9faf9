-- with: last_in_feed
SELECT market, beds, count(*) FILTER (feed = 'list-for-rent') AS rentals,
       count(*) FILTER (feed = 'list-for-sale') AS offers,
       median(price::DOUBLE) FILTER (feed = 'list-for-rent') AS median_rent,
       median(price::DOUBLE) FILTER (feed = 'list-for-sale') AS median_price,
       12 * median_rent / median_price AS gross_yield
FROM last_in_feed
WHERE price > 0 AND beds IS NOT NULL
GROUP BY market, beds
HAVING rentals > 0 AND offers > 0
