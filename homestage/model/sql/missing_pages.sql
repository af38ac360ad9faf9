-- The pages that a search's total calls for and that never came in usable form.
-- with: answered_pages
WITH asked AS (
    SELECT r.*, p.response_id IS NOT NULL AS usable,
           if(json_type(p.document, '$.meta.matching_rows') IN ('BIGINT', 'UBIGINT'),
              try_cast(p.document ->> '$.meta.matching_rows' AS BIGINT), NULL) AS total
    FROM feed_requests r LEFT JOIN answered_pages p ON p.request_id = r.request_id AND p.records IS NOT NULL
), expected AS (
    SELECT batch_date, feed, city, state_code, max(page_limit) AS step,
           unnest(range(0, greatest(coalesce(max(total), 1), 1), max(page_limit))) AS page_offset
    FROM asked
    GROUP BY batch_date, feed, city, state_code
    HAVING max(page_limit) >= 1
)
SELECT batch_date, feed, city, state_code, page_offset, step AS page_limit,
       if(count(request_id) > 0, 'failed', 'not_requested') AS reason
FROM expected LEFT JOIN asked USING (batch_date, feed, city, state_code, page_offset)
GROUP BY batch_date, feed, city, state_code, page_offset, step
HAVING count(*) FILTER (usable) = 0
