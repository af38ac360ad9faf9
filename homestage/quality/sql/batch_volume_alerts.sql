WITH calendar AS (
    SELECT feed,
           unnest(generate_series(min(batch_date), (SELECT max(batch_date) FROM listings), INTERVAL 1 DAY))::DATE AS day
    FROM listings GROUP BY feed
), volumes AS (
    SELECT c.feed, c.day AS batch_date, count(record_id) AS records
    FROM calendar c LEFT JOIN listings l ON l.feed = c.feed AND l.batch_date = c.day
    GROUP BY c.feed, c.day
), compared AS (
    SELECT *, if(count(*) OVER week = 7, median(records) OVER week, NULL) AS usual
    FROM volumes
    WINDOW week AS (PARTITION BY feed ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN records = 0 THEN 'missing' WHEN 2 * records < usual THEN 'low'
               WHEN records > 2 * usual THEN 'high' ELSE 'ok' END AS verdict
FROM compared
