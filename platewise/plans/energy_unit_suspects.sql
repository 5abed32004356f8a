-- Rows whose energy is at least three times the energy of their macronutrients.
WITH r AS (
  SELECT code, product_name, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS e,
    9 * CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END + 4 * CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END + 4 * CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS k
  FROM food_products
)
SELECT code, product_name, e AS energy_100g, k AS computed_kcal, e / k AS ratio FROM r
WHERE e IS NOT NULL AND k IS NOT NULL AND k >= 10 AND e >= 3 * k
