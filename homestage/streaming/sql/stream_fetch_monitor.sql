SELECT q.request_id, q.batch_date, q.feed, a.response_id IS NOT NULL AS served, a.response_id, a.received_at
FROM feed_requests q
LEFT JOIN feed_responses a
  ON a.request_id = q.request_id AND a.status = 200
 AND a.received_at BETWEEN q.queued_at AND q.queued_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY a.received_at, a.response_id) = 1
