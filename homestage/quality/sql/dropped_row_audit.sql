WITH items(table_name, feed, agents, special, required) AS (
    SELECT 'addresses', feed, agents, NULL,
           address.line || address.city || address.county || address.postal_code
    FROM listings
    UNION ALL
    SELECT 'offices', feed, agents,
           if(coalesce(office.advertiser_id::TEXT, office.email, office.href, office.id, office.name,
                       office.phones::TEXT, office.photo.href) IS NULL, 'all_null', NULL), ''
    FROM listings
    UNION ALL
    SELECT 'mls', feed, agents, NULL, mls.id FROM listings
    UNION ALL
    SELECT 'agents', feed, agents, NULL, a.id || a.name FROM (SELECT *, unnest(agents) AS a FROM listings)
    UNION ALL
    SELECT 'neighborhoods', feed, agents, NULL, n.id || n.city || n.name || n.state_code
    FROM (SELECT *, unnest(address.neighborhoods) AS n FROM listings)
    UNION ALL
    SELECT 'phones', feed, agents, NULL, p.number FROM (SELECT *, unnest(office.phones) AS p FROM listings)
    UNION ALL
    SELECT 'photos', feed, agents, if(len(p.tags) > 0, NULL, 'untagged'), p.href || property_id
    FROM (SELECT *, unnest(photos) AS p FROM listings)
)
SELECT table_name, feed,
       CASE WHEN coalesce(len(agents), 0) = 0 THEN 'no_agents' WHEN special IS NOT NULL THEN special
            WHEN required IS NULL THEN 'missing_required' ELSE 'kept' END AS outcome,
       count(*) AS items
FROM items
GROUP BY ALL
