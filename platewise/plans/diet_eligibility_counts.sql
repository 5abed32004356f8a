-- Eligible clean rows per resolved diet and their share of clean rows.
WITH clean_diets AS (
  WITH d AS (
    SELECT regime,
      trim(replace(max_glucides_g, ';', '')) AS g, trim(replace(max_proteines_g, ';', '')) AS p,
      trim(replace(max_lipides_g, ';', '')) AS l, trim(replace(max_calories, ';', '')) AS c
    FROM diet_caps
    WHERE regime IS NOT NULL AND max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL
      AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
  )
  SELECT regime,
    CASE WHEN regexp_full_match(g, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(g AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(g AS DOUBLE)) AS INTEGER) END AS max_glucides_g,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(p AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(p AS DOUBLE)) AS INTEGER) END AS max_proteines_g,
    CASE WHEN regexp_full_match(l, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(l AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(l AS DOUBLE)) AS INTEGER) END AS max_lipides_g,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(c AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(c AS DOUBLE)) AS INTEGER) END AS max_calories
  FROM d
), resolved AS (
  SELECT regime, min(max_glucides_g) AS max_glucides_g, min(max_proteines_g) AS max_proteines_g,
    min(max_lipides_g) AS max_lipides_g, min(max_calories) AS max_calories
  FROM clean_diets
  WHERE max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
  GROUP BY regime
), clean AS (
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
), pairs AS (
  SELECT r.regime, p.* FROM resolved r JOIN clean p
    ON p.carbohydrates_100g <= r.max_glucides_g AND p.proteins_100g <= r.max_proteines_g
   AND p.fat_100g <= r.max_lipides_g AND p.energy_100g <= r.max_calories
)
SELECT r.regime, CAST(count(p.regime) AS BIGINT) AS n_eligible,
  CASE WHEN (SELECT count(*) FROM clean) > 0 THEN count(p.regime) / (SELECT count(*) FROM clean) ELSE 0.0 END AS share
FROM resolved r LEFT JOIN pairs p ON p.regime = r.regime GROUP BY r.regime
