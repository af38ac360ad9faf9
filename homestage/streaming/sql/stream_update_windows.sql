-- with: timed_listings
SELECT market, feed, day, count(*) FILTER (prompt) AS on_time, count(*) FILTER (NOT prompt) AS late,
       count(*) FILTER (prompt AND client_display_flags.price_reduced) AS reduced,
       max(price) FILTER (prompt) AS max_price
FROM (SELECT *, update_time::DATE AS day, batch_date - day <= 3 AS prompt FROM timed_listings)
WHERE day IS NOT NULL
GROUP BY ALL
