-- Projected rows with each nutrient read as a plain decimal (exponent allowed), else null.
SELECT code, product_name, countries_en, nutriscore_grade,
  CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g,
  CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g,
  CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g,
  CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g,
  CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g
FROM food_products
