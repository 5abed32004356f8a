-- Edit activity per code and whether the code occurs in the export.
WITH m AS (SELECT DISTINCT * FROM product_updates)
SELECT code, CAST(count(*) AS BIGINT) AS n_updates, CAST(count(*) FILTER (WHERE op = 'delete') AS BIGINT) AS n_deletes,
  min(event_time) AS first_event, max(event_time) AS last_event,
  code IN (SELECT code FROM food_products WHERE code IS NOT NULL) AS in_catalogue
FROM m GROUP BY code
