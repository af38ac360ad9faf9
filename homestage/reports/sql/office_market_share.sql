-- with: last_of_property
WITH offices AS (
    SELECT market, office.id AS office_id, count(*) AS properties,
           count(*) / sum(count(*)) OVER (PARTITION BY market) AS share,
           list_unique(flatten(list([a.id FOR a IN coalesce(l.agents, [])])))::BIGINT AS agents
    FROM last_of_property l
    GROUP BY market, office.id
)
SELECT market, (row_number() OVER (PARTITION BY market ORDER BY properties DESC, office_id))::INT AS place,
       office_id, properties, share, agents
FROM offices
WHERE office_id IS NOT NULL
QUALIFY place <= 5
