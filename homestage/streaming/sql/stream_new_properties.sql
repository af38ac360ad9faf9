SELECT property_id, record_id, batch_date, feed, market, price, agents[1].id AS agent_id,
       a.name AS staged_agent_name
FROM listings
ANTI JOIN staged_properties USING (property_id)
LEFT JOIN staged_agents a ON a.agent_id = agents[1].id
WHERE property_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY batch_date, record_id) = 1
