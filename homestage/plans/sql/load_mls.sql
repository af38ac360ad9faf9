-- with: new_mls
SELECT * FROM new_mls
UNION ALL BY NAME
SELECT s.* FROM staged_mls s
ANTI JOIN new_mls n
  ON n.mls_id IS NOT DISTINCT FROM s.mls_id
