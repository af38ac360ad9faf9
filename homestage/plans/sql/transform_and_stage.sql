-- with: new_keys, table_shapes
WITH old_keys AS (
    SELECT 'addresses' AS table_name, [address_id] AS merge_key FROM staged_addresses
    UNION ALL SELECT 'agents', [agent_id] FROM staged_agents
    UNION ALL SELECT 'offices', [office_id, advertiser_id::TEXT] FROM staged_offices
    UNION ALL SELECT 'mls', [mls_id] FROM staged_mls
    UNION ALL SELECT 'neighborhoods', [neighborhood_id] FROM staged_neighborhoods
    UNION ALL SELECT 'photos', [property_id, href] FROM staged_photos
    UNION ALL SELECT 'phones', [office_id, number] FROM staged_phones
    UNION ALL SELECT 'properties', [agent_id, office_id, property_id, list_date, price::TEXT, price_reduced_date]
              FROM staged_properties
), all_keys AS (
    SELECT table_name, bool_or(staged) AS staged, bool_or(NOT staged) AS incoming
    FROM (SELECT *, true AS staged FROM old_keys UNION ALL SELECT *, false FROM new_keys)
    GROUP BY table_name, merge_key
)
SELECT table_name, count(*) FILTER (staged) AS rows_before, count(*) FILTER (NOT staged) AS inserted,
       count(*) FILTER (staged AND incoming) AS updated, count(staged) AS rows_after
FROM table_shapes LEFT JOIN all_keys USING (table_name)
GROUP BY table_name
