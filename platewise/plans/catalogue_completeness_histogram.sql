-- Rows per number of filled (not blank) information fields.
WITH f AS (
  SELECT CASE WHEN regexp_full_match(coalesce(code, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(product_name, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(brands, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(categories_en, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(countries_en, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(ingredients_text, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(nutriscore_grade, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(energy_100g, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(fat_100g, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(carbohydrates_100g, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(sugars_100g, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(proteins_100g, ''), '\s*') THEN 0 ELSE 1 END + CASE WHEN regexp_full_match(coalesce(salt_100g, ''), '\s*') THEN 0 ELSE 1 END AS n_filled FROM food_products
)
SELECT CAST(n_filled AS INTEGER) AS n_filled, CAST(count(*) AS BIGINT) AS n_rows, count(*) / (SELECT count(*) FROM f) AS share FROM f GROUP BY n_filled
