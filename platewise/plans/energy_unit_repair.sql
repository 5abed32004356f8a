-- Clean products whose energy is divided by 4.184 where it is at least three times that of the macronutrients.
WITH typed AS (
  SELECT code, product_name, countries_en, nutriscore_grade,
    CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g,
    CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g,
    CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g,
    CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g,
    CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g
  FROM food_products
  WHERE coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> ''
    AND coalesce(nutriscore_grade, '') <> ''
), marked AS (
  SELECT *, 9 * fat_100g + 4 * carbohydrates_100g + 4 * proteins_100g AS k, k >= 10 AND energy_100g >= 3 * k AS converted FROM typed
), repaired AS (
  SELECT * REPLACE (CASE WHEN converted THEN energy_100g / 4.184 ELSE energy_100g END AS energy_100g) FROM marked
)
SELECT code, product_name, countries_en, nutriscore_grade,
  energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g, converted
FROM repaired
WHERE energy_100g BETWEEN 1 AND 900 AND fat_100g BETWEEN 0 AND 100 AND carbohydrates_100g BETWEEN 0 AND 100
  AND proteins_100g BETWEEN 0 AND 100 AND salt_100g BETWEEN 0 AND 100
