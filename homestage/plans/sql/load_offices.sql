-- with: new_offices
SELECT * FROM new_offices
UNION ALL BY NAME
SELECT s.* FROM staged_offices s
ANTI JOIN new_offices n
  ON n.office_id IS NOT DISTINCT FROM s.office_id
 AND n.advertiser_id IS NOT DISTINCT FROM s.advertiser_id
