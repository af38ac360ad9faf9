-- with: missing_pages
WITH calls AS (
    SELECT * FROM refetch_responses
    WHERE attempt BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, feed, city, state_code, page_offset, page_limit, attempt ORDER BY refetch_id
    ) = 1
), successes AS (
    SELECT *, try_cast(regexp_replace(body, '\\ud[89a-f]', '\\u00', 'gi') AS JSON) AS document FROM calls
    WHERE status = 200
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, feed, city, state_code, page_offset, page_limit ORDER BY attempt
    ) = 1
)
SELECT batch_date, feed, city, state_code, g.page_offset, coalesce(attempt, 5) AS calls,
       attempt IS NOT NULL AS landed, refetch_id,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)
            WHEN json_type(document, '$.properties') = 'ARRAY' THEN json_array_length(document, '$.properties')
       END::INT AS records,
       count(attempt) OVER (PARTITION BY batch_date, feed) + (
           SELECT count(DISTINCT response_id) FROM feed_responses r
           WHERE r.status = 200 AND r.batch_date = g.batch_date AND r.feed = g.feed
       ) AS batch_pages
FROM missing_pages g LEFT JOIN successes USING (batch_date, feed, city, state_code, page_offset, page_limit)
