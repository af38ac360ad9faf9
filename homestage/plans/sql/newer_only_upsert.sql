-- with: property_candidates, timed_properties
SELECT agent_id, office_id, property_id, list_date, price, price_reduced_date, last_update, prop_status,
       listing_id,
       CASE WHEN record_id IS NULL THEN 'kept'
            WHEN bool_or(record_id IS NULL) OVER same_key THEN 'updated' ELSE 'inserted' END AS origin
FROM (FROM property_candidates UNION ALL BY NAME FROM timed_properties)
WINDOW same_key AS (PARTITION BY agent_id, office_id, property_id, list_date, price, price_reduced_date)
QUALIFY row_number() OVER (
    same_key ORDER BY update_time DESC NULLS LAST, batch_date DESC NULLS LAST, record_id DESC) = 1
