WITH offers AS (
    SELECT first(market ORDER BY batch_date, record_id) FILTER (feed = 'list-for-sale') AS market,
           min(batch_date) FILTER (feed = 'list-for-sale') AS opens,
           least(min(batch_date) FILTER (feed = 'list-sold'),
                 max(batch_date) FILTER (feed = 'list-for-sale') + 31) AS closes
    FROM listings l
    WHERE listing_id IS NOT NULL
    GROUP BY listing_id
    HAVING closes > opens
), calendar AS (
    SELECT generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY) AS days FROM listings
)
SELECT market, day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND day < closes) AS active
FROM (SELECT *, unnest((SELECT days FROM calendar))::DATE AS day FROM offers)
GROUP BY market, day
