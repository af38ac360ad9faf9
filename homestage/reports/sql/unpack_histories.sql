WITH entries AS (
    SELECT property_id, 'sale' AS kind, try_cast(unnest(sold_history) AS JSON) AS entry FROM staged_properties
    UNION ALL SELECT property_id, 'tax', try_cast(unnest(tax_history) AS JSON) FROM staged_properties
), spelled AS (
    SELECT property_id, kind, (entry -> if(kind = 'sale', '$.price', '$.tax'))::TEXT AS number,
           CASE WHEN kind = 'sale' THEN entry ->> '$.date'
                WHEN regexp_full_match((entry -> '$.year')::TEXT, '\d{1,4}')
                THEN lpad(entry ->> '$.year', 4, '0') || '-01-01' END AS day
    FROM entries
)
SELECT DISTINCT property_id, kind, try_cast(day AS DATE) AS event_date,
       if(regexp_full_match(number, '-?\d+'), try_cast(number AS BIGINT), NULL) AS amount
FROM spelled
WHERE property_id IS NOT NULL AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
  AND event_date IS NOT NULL
