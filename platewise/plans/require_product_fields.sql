-- Projected rows with every kept column but the code present (not null, not empty).
SELECT code, product_name, countries_en, nutriscore_grade,
  energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
FROM food_products
WHERE coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> ''
  AND coalesce(nutriscore_grade, '') <> '' AND coalesce(energy_100g, '') <> ''
  AND coalesce(fat_100g, '') <> '' AND coalesce(carbohydrates_100g, '') <> ''
  AND coalesce(proteins_100g, '') <> '' AND coalesce(salt_100g, '') <> ''
