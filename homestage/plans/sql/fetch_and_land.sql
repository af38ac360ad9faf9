-- with: answered_pages
WITH calls AS (
    SELECT * FROM feed_responses
    WHERE attempt BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1
), ended AS (
    SELECT *, (SELECT coalesce(min(attempt), 5) FROM calls c
               WHERE c.request_id = r.request_id AND c.status = 200) AS made
    FROM feed_requests r
)
SELECT e.request_id, e.batch_date, e.feed, e.made AS calls, coalesce(c.status = 200, false) AS landed,
       c.status AS last_status,
       if(c.status = 200, e.batch_date || '/' || replace(e.feed, '-', '_'), NULL) AS zone_key,
       json_array_length(p.records)::INT AS records
FROM ended e
LEFT JOIN calls c ON c.request_id = e.request_id AND c.attempt = e.made
LEFT JOIN answered_pages p ON p.response_id = c.response_id
