-- with: timed_properties
WITH held AS (
    SELECT agent_id, price, prop_status FROM timed_properties
    WHERE agent_id IS NOT NULL AND property_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_id, property_id
        ORDER BY update_time DESC NULLS LAST, price NULLS LAST, prop_status NULLS LAST) = 1
)
SELECT agent_id, name, count(*) AS properties, count(*) FILTER (prop_status = 'for_sale') AS for_sale,
       count(*) FILTER (prop_status = 'for_rent') AS for_rent, count(*) FILTER (prop_status = 'sold') AS sold,
       coalesce(sum(price) FILTER (price > 0 AND prop_status = 'for_sale'), 0)::DOUBLE AS asking_total,
       coalesce(sum(price) FILTER (price > 0 AND prop_status = 'sold'), 0)::DOUBLE AS sold_total
FROM held LEFT JOIN staged_agents USING (agent_id)
GROUP BY agent_id, name
