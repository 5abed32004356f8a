-- Codes added, removed or changed by the change feed.
WITH records AS (
  SELECT code, last_modified_t AS stamp, 0 AS kind, CAST(NULL AS BIGINT) AS update_id, 'upsert' AS op, product_name, countries_en, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
  FROM food_products WHERE code IS NOT NULL AND TRUE
  UNION ALL
  SELECT DISTINCT code, event_time, 1, update_id, op, product_name, countries_en, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
  FROM product_updates WHERE TRUE
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY stamp DESC, kind DESC, update_id DESC NULLS LAST, product_name DESC NULLS LAST, countries_en DESC NULLS LAST, nutriscore_grade DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST) AS rn
  FROM records
), merged AS (
  SELECT code, product_name, countries_en, nutriscore_grade, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g, stamp AS last_event FROM ranked
  WHERE rn = 1 AND op <> 'delete' AND coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> '' AND coalesce(nutriscore_grade, '') <> ''
    AND CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 AND CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100
), ranked_c AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, product_name DESC NULLS LAST, countries_en DESC NULLS LAST, nutriscore_grade DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST) AS rn
  FROM food_products WHERE code IS NOT NULL
), before AS (
  SELECT code, product_name, countries_en, nutriscore_grade, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g, last_modified_t FROM ranked_c WHERE rn = 1 AND coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> '' AND coalesce(nutriscore_grade, '') <> ''
    AND CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 AND CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100
)
SELECT coalesce(b.code, a.code) AS code,
  CASE WHEN b.code IS NULL THEN 'added' WHEN a.code IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.energy_100g AS energy_before, a.energy_100g AS energy_after
FROM before b FULL OUTER JOIN merged a ON a.code = b.code
WHERE b.code IS NULL OR a.code IS NULL OR a.product_name IS DISTINCT FROM b.product_name OR a.countries_en IS DISTINCT FROM b.countries_en OR a.nutriscore_grade IS DISTINCT FROM b.nutriscore_grade OR a.energy_100g IS DISTINCT FROM b.energy_100g OR a.fat_100g IS DISTINCT FROM b.fat_100g OR a.carbohydrates_100g IS DISTINCT FROM b.carbohydrates_100g OR a.proteins_100g IS DISTINCT FROM b.proteins_100g OR a.salt_100g IS DISTINCT FROM b.salt_100g
