SELECT a.line || '-' || a.city || '-' || a.county || '-' || a.postal_code AS address_id,
       count(DISTINCT [a.unit]) AS units, count(DISTINCT [a.line, a.city, a.county, a.postal_code]) AS splits,
       count(DISTINCT property_id) AS properties
FROM (SELECT address AS a, property_id FROM listings)
WHERE address_id IS NOT NULL
GROUP BY address_id
HAVING units > 1 OR splits > 1
