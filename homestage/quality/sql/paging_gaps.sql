-- with: missing_pages
SELECT * FROM missing_pages
