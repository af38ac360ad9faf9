WITH versions AS (
    SELECT property_id, photo.href, photo.tags
    FROM (SELECT *, unnest(photos) AS photo, generate_subscripts(photos, 1) AS pos FROM listings)
    WHERE property_id IS NOT NULL AND photo.href IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_id, photo.href ORDER BY batch_date DESC, record_id DESC, pos) = 1
), tagged AS (
    SELECT [property_id, href] AS photo, tag.label, tag.probability, pos,
           first_value(tag.label) OVER (
               PARTITION BY property_id, href ORDER BY tag.probability DESC NULLS LAST, pos) AS best
    FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM versions)
)
SELECT label, count(DISTINCT photo) AS photos, count(*) FILTER (pos = 1) AS as_first,
       count(DISTINCT photo) FILTER (best = label) AS as_best,
       count(*) FILTER (pos = 1 AND best IS DISTINCT FROM label) AS first_not_best,
       avg(probability) AS mean_probability
FROM tagged
WHERE label IS NOT NULL
GROUP BY label
