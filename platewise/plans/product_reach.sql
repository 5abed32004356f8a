-- Per current product, users and diets whose caps allow it.
WITH ranked_c AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, product_name DESC NULLS LAST, countries_en DESC NULLS LAST, nutriscore_grade DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST) AS rn
  FROM food_products WHERE code IS NOT NULL
), before AS (
  SELECT code, product_name, countries_en, nutriscore_grade, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g, last_modified_t FROM ranked_c WHERE rn = 1 AND coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> '' AND coalesce(nutriscore_grade, '') <> ''
    AND CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 AND CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100
), clean_diets AS (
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
), per_diet AS (
  SELECT r.regime, r.max_glucides_g, r.max_proteines_g, r.max_lipides_g, r.max_calories,
    (SELECT count(*) FROM users u WHERE u.regime_alimentaire = r.regime) AS n_users
  FROM resolved r
)
SELECT b.code, CAST(coalesce(sum(d.n_users), 0) AS BIGINT) AS n_users, CAST(count(d.regime) AS BIGINT) AS n_diets
FROM before b LEFT JOIN per_diet d
  ON b.carbohydrates_100g <= d.max_glucides_g AND b.proteins_100g <= d.max_proteines_g
 AND b.fat_100g <= d.max_lipides_g AND b.energy_100g <= d.max_calories
GROUP BY b.code
