-- The winning candidate of each office key.
-- with: ranked_listings
SELECT o.advertiser_id, o.email, o.href AS website, o.id AS office_id, o.name, o.photo.href AS photo_href
FROM (SELECT office AS o, standing FROM ranked_listings)
WHERE NOT (o.advertiser_id IS NULL AND o.email IS NULL AND o.href IS NULL AND o.id IS NULL
           AND o.name IS NULL AND o.photo.href IS NULL AND o.phones IS NULL)
QUALIFY row_number() OVER (PARTITION BY o.id, o.advertiser_id ORDER BY standing) = 1
