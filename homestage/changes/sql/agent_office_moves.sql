WITH main_offices AS (
    SELECT agent.id AS agent_id, date_trunc('month', batch_date)::DATE AS month, office.id AS office_id,
           count(DISTINCT listing_id) AS held
    FROM (SELECT *, unnest(agents) AS agent FROM listings)
    WHERE listing_id IS NOT NULL AND office.id IS NOT NULL AND agent.id IS NOT NULL AND agent."primary"
    GROUP BY agent_id, month, office_id
    QUALIFY row_number() OVER (PARTITION BY agent_id, month ORDER BY held DESC, office_id) = 1
)
SELECT agent_id, month, lag(month) OVER by_month AS previous_month,
       lag(office_id) OVER by_month AS from_office_id, office_id AS to_office_id, held AS listings
FROM main_offices
WINDOW by_month AS (PARTITION BY agent_id ORDER BY month)
QUALIFY from_office_id <> to_office_id
