-- Each record with a number that it shares with the records of the same content.
SELECT unnest(ids) AS record_id, list_min(ids) AS content_id
FROM (SELECT * EXCLUDE (record_id, batch_date, feed, market, page_no, rank), list(record_id) AS ids
      FROM listings GROUP BY ALL)
