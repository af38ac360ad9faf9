WITH gaps AS (
    SELECT *, batch_date - lag(batch_date) OVER (PARTITION BY property_id ORDER BY batch_date) AS gap
    FROM listings
    WHERE property_id IS NOT NULL
)
SELECT property_id, min(batch_date) AS first_batch, max(batch_date) AS last_batch, count(*) AS deliveries,
       min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price,
       bool_or(feed = 'list-sold') AS sold
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY property_id ORDER BY batch_date) AS spell FROM gaps)
GROUP BY property_id, spell
