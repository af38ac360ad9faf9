-- with: last_of_property
WITH homes AS (
    SELECT property_id, feed, prop_type, price, radians(address.lat) AS lat, radians(address.lon) AS lon
    FROM last_of_property
    WHERE price > 0 AND abs(address.lat) <= 90 AND abs(address.lon) <= 180
      AND NOT (address.lat = 0 AND address.lon = 0)
), distances AS (
    SELECT s.property_id, c.property_id AS comparable_id, c.price,
           2 * 6371000 * asin(least(1, sqrt(
               sin((c.lat - s.lat) / 2) ^ 2 + cos(s.lat) * cos(c.lat) * sin((c.lon - s.lon) / 2) ^ 2))) AS meters
    FROM homes s JOIN homes c ON c.prop_type = s.prop_type AND c.lat BETWEEN s.lat - 0.001 AND s.lat + 0.001
    WHERE s.feed = 'list-for-sale' AND c.feed = 'list-sold'
)
SELECT property_id,
       (row_number() OVER (PARTITION BY property_id ORDER BY round(meters), comparable_id))::INT AS place,
       comparable_id, round(meters)::INT AS distance_m, price AS comparable_price
FROM distances
WHERE meters <= 2000
QUALIFY place <= 5
