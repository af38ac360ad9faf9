-- with: timed_properties
WITH homes AS (
    SELECT address_id, price, building_size * if(building_units = 'sqm', 10.7639, 1)::DOUBLE AS area
    FROM timed_properties
    WHERE property_id IS NOT NULL AND prop_status = 'for_sale' AND price > 0 AND building_size > 0
      AND building_units IN ('sqft', 'sqm')
    QUALIFY row_number() OVER (
        PARTITION BY property_id ORDER BY update_time DESC NULLS LAST, price, area, address_id) = 1
), pieces AS (
    SELECT DISTINCT address_id, unnest(string_split(neighborhoods, '|')) AS neighborhood_id
    FROM staged_addresses
)
SELECT neighborhood_id, name, city, count(*) AS properties, median(price::DOUBLE) AS median_price,
       median(price / area) AS median_price_per_sqft
FROM homes JOIN pieces USING (address_id) JOIN staged_neighborhoods USING (neighborhood_id)
GROUP BY ALL
