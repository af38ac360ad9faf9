-- The listings that have agents, with the lowest standing for the one that wins a key.
-- with: timed_listings
SELECT *, row_number() OVER (ORDER BY batch_date DESC, update_time DESC NULLS LAST, record_id DESC) AS standing
FROM timed_listings
WHERE len(agents) > 0
