-- Clean users joined to clean diet rows by exact name, every column of both; repeated diets fan out.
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
)
SELECT u.utilisateur_id, u.age, u.sexe, u.poids, u.regime_alimentaire,
  d.regime, d.max_glucides_g, d.max_proteines_g, d.max_lipides_g, d.max_calories
FROM users u JOIN clean_diets d ON u.regime_alimentaire = d.regime
