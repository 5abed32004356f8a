-- The raw catalogue's columns in file order with their types.
SELECT * FROM (VALUES
  (1, 'code', 'string', true), (2, 'created_t', 'timestamp', true), (3, 'last_modified_t', 'timestamp', true),
  (4, 'product_name', 'string', true), (5, 'brands', 'string', true), (6, 'categories_en', 'string', true),
  (7, 'countries_en', 'string', true), (8, 'ingredients_text', 'string', true), (9, 'nutriscore_grade', 'string', true),
  (10, 'energy_100g', 'string', true), (11, 'fat_100g', 'string', true), (12, 'carbohydrates_100g', 'string', true),
  (13, 'sugars_100g', 'string', true), (14, 'proteins_100g', 'string', true), (15, 'salt_100g', 'string', true),
  (16, 'packaging_tags', 'string', true)
) AS t(position, column_name, data_type, nullable)
