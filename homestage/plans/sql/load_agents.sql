-- with: new_agents
SELECT * FROM new_agents
UNION ALL BY NAME
SELECT s.* FROM staged_agents s
ANTI JOIN new_agents n
  ON n.agent_id IS NOT DISTINCT FROM s.agent_id
