SELECT property_id, batch_date, string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds, count(*) AS records,
       count(DISTINCT price) AS prices, count(DISTINCT prop_status) AS statuses,
       bool_or(listing_id IS NOT NULL AND listing_feeds > 1) AS same_listing
FROM (SELECT *, count(DISTINCT feed) OVER (PARTITION BY property_id, batch_date, listing_id) AS listing_feeds
      FROM listings WHERE property_id IS NOT NULL)
GROUP BY property_id, batch_date
HAVING count(DISTINCT feed) > 1
