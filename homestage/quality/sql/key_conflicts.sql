WITH variants(table_name, entity_id, batch_date, fields) AS (
    SELECT 'agents', a.id, batch_date, MAP {
        'advertiser_id': a.advertiser_id, 'name': a.name, 'photo.href': a.photo.href,
        'primary': a."primary"::TEXT}
    FROM (SELECT batch_date, unnest(agents) AS a FROM listings)
    WHERE a.id || a.name IS NOT NULL
    UNION
    SELECT 'mls', mls.id, batch_date,
           MAP {'abbreviation': mls.abbreviation, 'name': mls.name, 'plan_id': mls.plan_id, 'type': mls.type}
    FROM listings
    WHERE len(agents) > 0 AND mls.id IS NOT NULL
    UNION
    SELECT 'neighborhoods', n.id, batch_date,
           MAP {'city': n.city, 'level': n.level, 'name': n.name, 'state_code': n.state_code}
    FROM (SELECT batch_date, unnest(address.neighborhoods) AS n FROM listings WHERE len(agents) > 0)
    WHERE n.id || n.city || n.name || n.state_code IS NOT NULL
), varying AS (
    SELECT table_name, entity_id, batch_date, f.key AS field, count(*) AS variants
    FROM (SELECT *, unnest(map_entries(fields)) AS f FROM variants)
    GROUP BY ALL
    HAVING count(DISTINCT [f.value]) > 1
)
SELECT table_name, entity_id, batch_date, variants, string_agg(field, ',' ORDER BY field) AS differing
FROM varying
GROUP BY ALL
