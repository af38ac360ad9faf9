-- with: answered_pages
WITH searches AS (
    SELECT r.batch_date, r.feed, city, state_code, max(page_limit) AS step,
           max(if(json_type(p.document, '$.meta.matching_rows') IN ('BIGINT', 'UBIGINT'),
                  try_cast(p.document ->> '$.meta.matching_rows' AS BIGINT), NULL)) AS total
    FROM feed_requests r LEFT JOIN answered_pages p ON p.request_id = r.request_id AND p.records IS NOT NULL
    GROUP BY r.batch_date, r.feed, city, state_code
    HAVING max(page_limit) >= 1
), latest AS (
    SELECT * FROM searches
    QUALIFY row_number() OVER (PARTITION BY feed, city, state_code ORDER BY total IS NULL, batch_date DESC) = 1
)
SELECT (SELECT max(batch_date) + 1 FROM feed_requests) AS batch_date, feed, city, state_code,
       unnest(range(0, greatest(coalesce(total, 1), 1), step)) AS page_offset, step AS page_limit
FROM latest
