-- The 100 brands with most clean rows, with mean energy as read.
WITH kept AS (
  SELECT trim(brands) AS brand, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy FROM food_products
  WHERE coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> '' AND coalesce(nutriscore_grade, '') <> ''
    AND CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 AND CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100
), c AS (
  SELECT brand, count(*) AS n_rows, avg(energy) AS mean_energy FROM kept
  WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, brand ASC) AS INTEGER) AS rank, brand, CAST(n_rows AS BIGINT) AS n_rows, mean_energy
FROM c ORDER BY n_rows DESC, brand ASC LIMIT 100
