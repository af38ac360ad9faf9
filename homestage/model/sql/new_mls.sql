-- The winning candidate of each listing-service key.
-- with: ranked_listings
SELECT mls.abbreviation, mls.id AS mls_id, mls.name, mls.plan_id, mls.type
FROM ranked_listings
WHERE mls.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mls.id ORDER BY standing) = 1
