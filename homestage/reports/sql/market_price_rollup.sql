-- with: last_in_feed
SELECT (3 - grouping(state_code) - grouping(county) - grouping(city))::INT AS depth, feed, state_code, county,
       city, count(*) AS properties, min(price) AS min_price, max(price) AS max_price,
       median(price::DOUBLE) AS median_price
FROM (SELECT feed, address.state_code, address.county, address.city, price FROM last_in_feed WHERE price > 0)
GROUP BY feed, ROLLUP (state_code, county, city)
