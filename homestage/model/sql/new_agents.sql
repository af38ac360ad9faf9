-- The winning candidate of each agent key.
-- with: ranked_listings
SELECT a.advertiser_id, a.id AS agent_id, a.name, a.photo.href AS photo_href, a."primary"
FROM (SELECT unnest(agents) AS a, generate_subscripts(agents, 1) AS pos, standing FROM ranked_listings)
WHERE a.id IS NOT NULL AND a.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY standing, pos) = 1
