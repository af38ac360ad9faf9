SELECT record_id,
       list_aggregate([coalesce(n.id, 'null') FOR n IN address.neighborhoods], 'string_agg', '|')
           AS neighborhood_ids,
       list_aggregate([coalesce(a.id, 'null') FOR a IN agents], 'string_agg', '|') AS agent_ids
FROM listings
