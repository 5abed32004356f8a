-- Row and column count of the raw catalogue.
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM (DESCRIBE food_products)) AS INTEGER) AS n_columns
FROM food_products
