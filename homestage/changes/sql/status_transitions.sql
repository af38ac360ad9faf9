-- with: timed_listings
WITH stays AS (
    SELECT listing_id, record_id, update_time, market, lower(trim(raw.status, ' ')) AS status
    FROM timed_listings
    WHERE listing_id IS NOT NULL AND update_time IS NOT NULL AND status <> ''
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY listing_id ORDER BY update_time, record_id)
), moves AS (
    SELECT market, lag(status) OVER by_time AS from_status, status AS to_status,
           epoch_us(update_time) - epoch_us(lag(update_time) OVER by_time) AS micros
    FROM stays
    WINDOW by_time AS (PARTITION BY listing_id ORDER BY update_time, record_id)
)
SELECT market, from_status, to_status, count(*) AS transitions, avg(micros) / 86400e6 AS mean_days
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
