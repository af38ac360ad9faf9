-- Each successful answer once, with its array of records if it has one.
-- DuckDB refuses the escape of half a character, which JSON allows, so surrogate escapes are blanked first.
SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN document
               WHEN json_type(document, '$.properties') = 'ARRAY' THEN document -> '$.properties' END AS records
FROM (
    SELECT DISTINCT *, try_cast(regexp_replace(body, '\\ud[89a-f]', '\\u00', 'gi') AS JSON) AS document
    FROM feed_responses WHERE status = 200
)
