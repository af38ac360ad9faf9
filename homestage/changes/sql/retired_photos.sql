-- with: timed_listings
WITH last_shown AS (
    SELECT property_id, batch_date, photos FROM timed_listings
    WHERE photos IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_id ORDER BY update_time DESC NULLS LAST, batch_date DESC, record_id DESC
    ) = 1
), shown AS (
    SELECT property_id, unnest(photos).href AS href FROM last_shown
)
SELECT property_id, href, tag, batch_date AS absent_on
FROM staged_photos JOIN last_shown USING (property_id) ANTI JOIN shown USING (property_id, href)
