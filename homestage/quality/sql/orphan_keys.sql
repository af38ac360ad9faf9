WITH dangling(link, missing_key) AS (
    SELECT 'properties.address_id', address_id
    FROM staged_properties ANTI JOIN staged_addresses USING (address_id)
    UNION ALL
    SELECT 'properties.agent_id', agent_id FROM staged_properties ANTI JOIN staged_agents USING (agent_id)
    UNION ALL
    SELECT 'properties.office_id', office_id FROM staged_properties ANTI JOIN staged_offices USING (office_id)
    UNION ALL
    SELECT 'properties.mls_id', mls_id FROM staged_properties ANTI JOIN staged_mls USING (mls_id)
    UNION ALL
    SELECT 'photos.property_id', property_id FROM staged_photos ANTI JOIN staged_properties USING (property_id)
    UNION ALL
    SELECT 'phones.office_id', office_id FROM staged_phones ANTI JOIN staged_offices USING (office_id)
    UNION ALL
    SELECT 'addresses.neighborhoods', nullif(neighborhood_id, 'null')
    FROM (SELECT DISTINCT address_id, unnest(string_split(neighborhoods, '|')) AS neighborhood_id
          FROM staged_addresses)
    ANTI JOIN staged_neighborhoods USING (neighborhood_id)
)
SELECT link, missing_key, count(*) AS referring_rows FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
