WITH fields AS (
    SELECT batch_date, feed, unnest(map_entries(MAP {
        'property_id': property_id, 'listing_id': listing_id, 'list_date': list_date,
        'last_update': last_update, 'price': price::TEXT, 'agents': repeat('x', len(agents)),
        'office.id': office.id, 'mls.id': mls.id, 'address.line': address.line, 'address.city': address.city,
        'address.county': address.county, 'address.postal_code': address.postal_code})) AS f
    FROM listings
), counts AS (
    SELECT batch_date, feed, f.key AS field, count(*) AS records, count(*) FILTER (f.value IS NULL) AS nulls,
           count(*) FILTER (trim(f.value, ' ') = '') AS blanks,
           count(*) FILTER (trim(f.value, ' ') <> '') / count(*) AS filled_share
    FROM fields
    GROUP BY ALL
)
SELECT *, lag(filled_share) OVER (PARTITION BY feed, field ORDER BY batch_date) AS previous_share FROM counts
