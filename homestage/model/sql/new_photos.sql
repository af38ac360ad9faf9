-- The winning candidate of each photo key.
-- with: ranked_listings
SELECT property_id, p.description, p.href, p.title, p.type, p.tags[1].label AS tag
FROM (SELECT property_id, unnest(photos) AS p, generate_subscripts(photos, 1) AS pos, standing
      FROM ranked_listings)
WHERE property_id IS NOT NULL AND p.href IS NOT NULL AND len(p.tags) > 0
QUALIFY row_number() OVER (PARTITION BY property_id, p.href ORDER BY standing, pos) = 1
