-- The distinct candidate keys of all eight tables.
-- with: new_addresses, new_agents, new_offices, new_mls, new_neighborhoods, new_photos, new_phones
-- with: new_properties
SELECT 'addresses' AS table_name, [address_id] AS merge_key FROM new_addresses
UNION ALL SELECT 'agents', [agent_id] FROM new_agents
UNION ALL SELECT 'offices', [office_id, advertiser_id::TEXT] FROM new_offices
UNION ALL SELECT 'mls', [mls_id] FROM new_mls
UNION ALL SELECT 'neighborhoods', [neighborhood_id] FROM new_neighborhoods
UNION ALL SELECT 'photos', [property_id, href] FROM new_photos
UNION ALL SELECT 'phones', [office_id, number] FROM new_phones
UNION ALL SELECT 'properties', [agent_id, office_id, property_id, list_date, price::TEXT, price_reduced_date]
          FROM new_properties
