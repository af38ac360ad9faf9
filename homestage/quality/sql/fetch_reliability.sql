SELECT batch_date, feed, count(*) AS calls, count(DISTINCT request_id) AS requests,
       count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS timeouts, calls - succeeded - throttled - timeouts AS other_errors,
       requests - count(DISTINCT request_id) FILTER (status = 200 AND attempt BETWEEN 1 AND 5) AS exhausted,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM feed_responses)
GROUP BY batch_date, feed
