-- with: new_properties
SELECT * FROM new_properties
UNION ALL BY NAME
SELECT s.* FROM staged_properties s
ANTI JOIN new_properties n
  ON n.agent_id IS NOT DISTINCT FROM s.agent_id
 AND n.office_id IS NOT DISTINCT FROM s.office_id
 AND n.property_id IS NOT DISTINCT FROM s.property_id
 AND n.list_date IS NOT DISTINCT FROM s.list_date
 AND n.price IS NOT DISTINCT FROM s.price
 AND n.price_reduced_date IS NOT DISTINCT FROM s.price_reduced_date
