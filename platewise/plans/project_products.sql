-- The nine kept catalogue columns of every raw row, as text.
SELECT code, product_name, countries_en, nutriscore_grade,
  energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
FROM food_products
