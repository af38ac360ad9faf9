-- The winning candidate of each address key.
-- with: ranked_listings
SELECT a.city, a.country, a.county, a.county_needed_for_uniq, a.fips_code, a.lat AS latitude,
       a.line AS address_line, a.lon AS longitude, a.neighborhood_name,
       list_aggregate([coalesce(n.id, 'null') FOR n IN a.neighborhoods], 'string_agg', '|') AS neighborhoods,
       a.postal_code, a.state, a.state_code, a.street, a.street_number, a.street_suffix, a.time_zone, a.unit,
       a.line || '-' || a.city || '-' || a.county || '-' || a.postal_code AS address_id
FROM (SELECT address AS a, standing FROM ranked_listings)
WHERE address_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY standing) = 1
