-- The winning candidate of each neighborhood key.
-- with: ranked_listings
SELECT n.city, n.id AS neighborhood_id, n.level, n.name, n.state_code
FROM (SELECT unnest(address.neighborhoods) AS n, generate_subscripts(address.neighborhoods, 1) AS pos, standing
      FROM ranked_listings)
WHERE n.id || n.city || n.name || n.state_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY standing, pos) = 1
