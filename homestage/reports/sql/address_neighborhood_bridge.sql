WITH pieces AS (
    SELECT address_id, unnest(ids) AS neighborhood_id, generate_subscripts(ids, 1) - 1 AS place
    FROM (SELECT address_id, string_split(neighborhoods, '|') AS ids FROM staged_addresses)
)
SELECT address_id, p.neighborhood_id, min(place)::INT AS pos, n.neighborhood_id IS NOT NULL AS known, name, level
FROM pieces p LEFT JOIN staged_neighborhoods n ON n.neighborhood_id = p.neighborhood_id
WHERE p.neighborhood_id NOT IN ('', 'null')
GROUP BY ALL
