-- Codes on several rows: rows, distinct whole rows, names, edit span.
WITH d AS (SELECT DISTINCT * FROM food_products)
SELECT f.code, CAST(count(*) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM d WHERE d.code = f.code) AS BIGINT) AS n_distinct_rows,
  CAST(count(DISTINCT f.product_name) AS BIGINT) AS n_names, min(f.last_modified_t) AS first_modified, max(f.last_modified_t) AS last_modified
FROM food_products f WHERE f.code IS NOT NULL GROUP BY f.code HAVING count(*) > 1
