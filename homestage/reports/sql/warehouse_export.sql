SELECT agent_id, office_id, property_id, list_date, price, price_reduced_date, prop_status, a.address_line,
       a.city, a.state_code, g.name AS agent_name, m.name AS mls_name,
       (SELECT o.name FROM staged_offices o WHERE o.office_id = p.office_id
        ORDER BY o.advertiser_id DESC NULLS LAST LIMIT 1) AS office_name,
       (SELECT n.number FROM staged_phones n WHERE n.office_id = p.office_id
        ORDER BY n."primary" IS TRUE DESC, n.number LIMIT 1) AS office_phone,
       (SELECT count(*) FROM staged_photos f WHERE f.property_id = p.property_id) AS tagged_photos
FROM staged_properties p
LEFT JOIN staged_addresses a USING (address_id)
LEFT JOIN staged_agents g USING (agent_id)
LEFT JOIN staged_mls m USING (mls_id)
