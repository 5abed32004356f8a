-- One link per day 1..7 for every clean user whose diet name matches a resolved diet
-- with at least one eligible clean product row; menu_id = utilisateur_id * 7 + jour - 1.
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
), users AS (
  SELECT CAST(utilisateur_id AS BIGINT) AS utilisateur_id,
    CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(trim(age) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS age,
    sexe,
    CASE WHEN regexp_full_match(trim(poids), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(poids) AS DOUBLE) END AS poids,
    regime_alimentaire
  FROM user_profiles
  WHERE utilisateur_id IS NOT NULL AND signup_at IS NOT NULL
    AND coalesce(age, '') <> '' AND coalesce(sexe, '') <> '' AND coalesce(poids, '') <> ''
    AND coalesce(regime_alimentaire, '') <> ''
), resolved AS (
  SELECT regime, min(max_glucides_g) AS g, min(max_proteines_g) AS p, min(max_lipides_g) AS l, min(max_calories) AS c
  FROM clean_diets
  WHERE max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
  GROUP BY regime
), products AS (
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
), served AS (
  SELECT r.regime FROM resolved r
  WHERE EXISTS (SELECT 1 FROM products x WHERE x.carbohydrates_100g <= r.g AND x.proteins_100g <= r.p
    AND x.fat_100g <= r.l AND x.energy_100g <= r.c)
)
SELECT u.utilisateur_id, u.utilisateur_id * 7 + j.jour - 1 AS menu_id, CAST(j.jour AS INTEGER) AS jour
FROM users u JOIN served s ON u.regime_alimentaire = s.regime
CROSS JOIN (SELECT unnest(range(1, 8)) AS jour) j
