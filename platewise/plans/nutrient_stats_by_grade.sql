-- Per grade and nutrient: rows, mean, sample stddev, min, max over clean rows.
WITH clean AS (
  WITH typed AS (
    SELECT code, product_name, countries_en, nutriscore_grade,
      energy_100g AS e_txt, fat_100g AS f_txt, carbohydrates_100g AS c_txt,
      proteins_100g AS p_txt, salt_100g AS s_txt,
      CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g,
      CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g,
      CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g,
      CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g,
      CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g
    FROM food_products
    WHERE coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> ''
      AND coalesce(nutriscore_grade, '') <> ''
  )
  SELECT code, product_name, countries_en, nutriscore_grade,
    energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
  FROM typed
  WHERE energy_100g BETWEEN 1 AND 900
    AND fat_100g BETWEEN 0 AND 100 AND carbohydrates_100g BETWEEN 0 AND 100
    AND proteins_100g BETWEEN 0 AND 100 AND salt_100g BETWEEN 0 AND 100
), g AS (
  SELECT *, lower(trim(nutriscore_grade)) AS grade FROM clean
), u AS (
  SELECT grade, 'energy' AS nutrient, energy_100g AS v FROM g UNION ALL
  SELECT grade, 'fat', fat_100g FROM g UNION ALL
  SELECT grade, 'carbohydrates', carbohydrates_100g FROM g UNION ALL
  SELECT grade, 'proteins', proteins_100g FROM g UNION ALL
  SELECT grade, 'salt', salt_100g FROM g
)
SELECT grade, nutrient, CAST(count(v) AS BIGINT) AS n_rows, avg(v) AS mean,
  CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM u GROUP BY grade, nutrient
