WITH RECURSIVE records AS (
    SELECT DISTINCT property_id, [mls.abbreviation, mls.id] AS number,
           [regexp_replace(trim(lower(coalesce(part, '')), ' '), ' +', ' ', 'g')
            FOR part IN [address.line, address.city, address.postal_code, address.unit]] AS place
    FROM listings
    WHERE property_id IS NOT NULL
), marks AS (
    SELECT property_id, number AS mark FROM records WHERE number[1] <> '' AND number[2] <> ''
    UNION SELECT property_id, place FROM records WHERE place[1] <> '' AND place[2] <> '' AND place[3] <> ''
), reach AS (
    SELECT property_id, property_id AS other FROM records
    UNION
    SELECT r.property_id, b.property_id
    FROM reach r JOIN marks a ON a.property_id = r.other JOIN marks b USING (mark)
)
SELECT property_id, min(other) AS home_id, count(*) AS members FROM reach GROUP BY property_id
