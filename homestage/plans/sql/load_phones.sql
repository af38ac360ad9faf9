-- with: new_phones
SELECT * FROM new_phones
UNION ALL BY NAME
SELECT s.* FROM staged_phones s
ANTI JOIN new_phones n
  ON n.office_id IS NOT DISTINCT FROM s.office_id
 AND n.number IS NOT DISTINCT FROM s.number
