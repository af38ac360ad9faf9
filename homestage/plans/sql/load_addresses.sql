-- with: new_addresses
SELECT * FROM new_addresses
UNION ALL BY NAME
SELECT s.* FROM staged_addresses s
ANTI JOIN new_addresses n
  ON n.address_id IS NOT DISTINCT FROM s.address_id
