-- The winning candidate of each phone key.
-- with: ranked_listings
SELECT office_id, p.number, p."primary", p.type
FROM (SELECT office.id AS office_id, unnest(office.phones) AS p,
             generate_subscripts(office.phones, 1) AS pos, standing
      FROM ranked_listings)
WHERE p.number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY office_id, p.number ORDER BY standing, pos) = 1
