-- One row of the properties table per listing and agent, with its key and where it came from.
-- with: ranked_listings
SELECT concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
       agent.id AS agent_id, baths, baths_full, baths_half, try_cast(beds AS INT) AS beds,
       l.building_size.size AS building_size, l.building_size.units AS building_units, client_display_flags.*,
       data_source_name, garage, last_update, list_date, list_tracking, listing_id,
       l.lot_size.size AS lot_size, l.lot_size.units AS lot_units, mls.id AS mls_id, office.id AS office_id,
       page_no, photo_count, price, price_reduced_date, products, prop_status, prop_type, prop_sub_type,
       property_id, rank, raw.status AS raw_status, rdc_app_url, rdc_web_url, sold_history, source,
       tax_history, thumbnail, virtual_tour.href AS virtual_tour_href, year_built,
       [agent.id, office.id, property_id, list_date, price::TEXT, price_reduced_date] AS merge_key,
       standing, batch_date, record_id, update_time
FROM (SELECT *, unnest(agents) AS agent FROM ranked_listings) l
