-- with: new_photos
SELECT * FROM new_photos
UNION ALL BY NAME
SELECT s.* FROM staged_photos s
ANTI JOIN new_photos n
  ON n.property_id IS NOT DISTINCT FROM s.property_id
 AND n.href IS NOT DISTINCT FROM s.href
