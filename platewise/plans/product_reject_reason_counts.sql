-- Rows per cleaning outcome and share.
WITH o AS (
  SELECT coalesce(CASE
    WHEN coalesce(product_name, '') = '' THEN 'missing_name'
    WHEN coalesce(countries_en, '') = '' THEN 'missing_country'
    WHEN coalesce(nutriscore_grade, '') = '' THEN 'missing_grade'
    WHEN coalesce(energy_100g, '') = '' OR coalesce(fat_100g, '') = '' OR coalesce(carbohydrates_100g, '') = ''
      OR coalesce(proteins_100g, '') = '' OR coalesce(salt_100g, '') = '' THEN 'missing_nutrient'
    WHEN CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END IS NULL
      OR CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END IS NULL THEN 'unreadable_nutrient'
    WHEN NOT CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 THEN 'energy_out_of_range'
    WHEN NOT (CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100
      AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100) THEN 'nutrient_out_of_range'
  END, 'kept') AS outcome FROM food_products
)
SELECT outcome, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM o) AS share FROM o GROUP BY outcome
