-- Per raw column: rows, nulls, blank texts, exact distinct values, null share.
WITH u AS (
  SELECT 0 AS pos, 'code' AS column_name, CAST(code AS VARCHAR) AS v, (code IS NOT NULL AND regexp_full_match(code, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 1 AS pos, 'created_t' AS column_name, CAST(created_t AS VARCHAR) AS v, FALSE AS empty FROM food_products
  UNION ALL SELECT 2 AS pos, 'last_modified_t' AS column_name, CAST(last_modified_t AS VARCHAR) AS v, FALSE AS empty FROM food_products
  UNION ALL SELECT 3 AS pos, 'product_name' AS column_name, CAST(product_name AS VARCHAR) AS v, (product_name IS NOT NULL AND regexp_full_match(product_name, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 4 AS pos, 'brands' AS column_name, CAST(brands AS VARCHAR) AS v, (brands IS NOT NULL AND regexp_full_match(brands, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 5 AS pos, 'categories_en' AS column_name, CAST(categories_en AS VARCHAR) AS v, (categories_en IS NOT NULL AND regexp_full_match(categories_en, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 6 AS pos, 'countries_en' AS column_name, CAST(countries_en AS VARCHAR) AS v, (countries_en IS NOT NULL AND regexp_full_match(countries_en, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 7 AS pos, 'ingredients_text' AS column_name, CAST(ingredients_text AS VARCHAR) AS v, (ingredients_text IS NOT NULL AND regexp_full_match(ingredients_text, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 8 AS pos, 'nutriscore_grade' AS column_name, CAST(nutriscore_grade AS VARCHAR) AS v, (nutriscore_grade IS NOT NULL AND regexp_full_match(nutriscore_grade, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 9 AS pos, 'energy_100g' AS column_name, CAST(energy_100g AS VARCHAR) AS v, (energy_100g IS NOT NULL AND regexp_full_match(energy_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 10 AS pos, 'fat_100g' AS column_name, CAST(fat_100g AS VARCHAR) AS v, (fat_100g IS NOT NULL AND regexp_full_match(fat_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 11 AS pos, 'carbohydrates_100g' AS column_name, CAST(carbohydrates_100g AS VARCHAR) AS v, (carbohydrates_100g IS NOT NULL AND regexp_full_match(carbohydrates_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 12 AS pos, 'sugars_100g' AS column_name, CAST(sugars_100g AS VARCHAR) AS v, (sugars_100g IS NOT NULL AND regexp_full_match(sugars_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 13 AS pos, 'proteins_100g' AS column_name, CAST(proteins_100g AS VARCHAR) AS v, (proteins_100g IS NOT NULL AND regexp_full_match(proteins_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 14 AS pos, 'salt_100g' AS column_name, CAST(salt_100g AS VARCHAR) AS v, (salt_100g IS NOT NULL AND regexp_full_match(salt_100g, '\s*')) AS empty FROM food_products
  UNION ALL SELECT 15 AS pos, 'packaging_tags' AS column_name, CAST(packaging_tags AS VARCHAR) AS v, (packaging_tags IS NOT NULL AND regexp_full_match(packaging_tags, '\s*')) AS empty FROM food_products
)
SELECT column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE empty) AS BIGINT) AS n_empty, CAST(count(DISTINCT v) AS BIGINT) AS n_distinct,
  count(*) FILTER (WHERE v IS NULL) / count(*) AS null_share
FROM u GROUP BY pos, column_name
