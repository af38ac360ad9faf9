SELECT record_id, pos::INT AS agent_pos, property_id, price, agents[pos + 1].id AS agent_id,
       agents[pos + 1]."primary" AS agent_primary, office.id AS office_id, mls.id AS mls_id,
       concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
       l.building_size.size AS building_size, l.building_size.units AS building_units,
       raw.status AS raw_status, virtual_tour.href AS virtual_tour_href,
       client_display_flags.is_new_construction
FROM (SELECT *, unnest(if(len(agents) > 0, range(len(agents)), [-1])) AS pos FROM listings) l
