-- with: property_candidates
WITH marked AS (
    SELECT *, batch_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-14' AS reloaded,
           first_value(update_time) OVER (PARTITION BY merge_key ORDER BY standing) AS time_before
    FROM property_candidates
)
SELECT agent_id, office_id, property_id, list_date, price, price_reduced_date, prop_status, last_update,
       reloaded, coalesce(update_time < time_before, false) AS rolled_back
FROM marked
QUALIFY row_number() OVER (PARTITION BY merge_key ORDER BY reloaded DESC, standing) = 1
