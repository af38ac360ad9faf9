SELECT record_id, batch_date, feed, property_id, last_update, price, address.city,
       len(agents)::INT AS agent_count
FROM listings
WHERE feed = 'list-for-sale'
QUALIFY batch_date = max(batch_date) OVER ()
