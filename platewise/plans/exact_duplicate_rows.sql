-- Whole catalogue rows occurring at least twice, with their copy count.
SELECT code, created_t, last_modified_t, product_name, brands, categories_en, countries_en, ingredients_text, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, packaging_tags, CAST(count(*) AS BIGINT) AS copies FROM food_products GROUP BY ALL HAVING count(*) >= 2
