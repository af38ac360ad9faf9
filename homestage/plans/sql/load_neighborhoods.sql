-- with: new_neighborhoods
SELECT * FROM new_neighborhoods
UNION ALL BY NAME
SELECT s.* FROM staged_neighborhoods s
ANTI JOIN new_neighborhoods n
  ON n.neighborhood_id IS NOT DISTINCT FROM s.neighborhood_id
