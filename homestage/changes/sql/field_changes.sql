WITH fields AS (
    SELECT record_id, listing_id, batch_date, unnest(map_entries(MAP {
        'price': price::TEXT, 'prop_status': prop_status, 'raw.status': raw.status, 'beds': beds::TEXT,
        'baths': baths::TEXT, 'photo_count': photo_count::TEXT, 'office.id': office.id, 'mls.id': mls.id,
        'address.line': address.line,
        'client_display_flags.is_pending': client_display_flags.is_pending::TEXT})) AS f
    FROM listings
    WHERE listing_id IS NOT NULL
)
SELECT record_id, f.key AS field, listing_id, batch_date, lag(f.value) OVER arrival AS old_value,
       f.value AS new_value
FROM fields
WINDOW arrival AS (PARTITION BY listing_id, f.key ORDER BY batch_date, record_id)
QUALIFY row_number() OVER arrival > 1 AND old_value IS DISTINCT FROM new_value
