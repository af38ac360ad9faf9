-- with: new_properties
WITH incoming AS (
    SELECT *, true AS equal FROM (FROM new_properties INTERSECT FROM staged_properties)
    UNION ALL SELECT *, false FROM (FROM new_properties EXCEPT FROM staged_properties)
)
SELECT n.agent_id, n.office_id, n.property_id, n.list_date, n.price, n.price_reduced_date,
       CASE WHEN s.address_id IS NULL THEN 'insert' WHEN n.equal THEN 'same' ELSE 'update' END AS action,
       s.prop_status AS old_status, n.prop_status AS new_status
FROM incoming n
LEFT JOIN staged_properties s
  ON (s.agent_id, s.office_id, s.property_id, s.list_date, s.price, s.price_reduced_date)
     IS NOT DISTINCT FROM (n.agent_id, n.office_id, n.property_id, n.list_date, n.price, n.price_reduced_date)
