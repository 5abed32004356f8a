-- Users per declared diet text, clean users, and whether the text names a resolved diet.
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
), counts AS (
  SELECT regime_alimentaire, count(*) AS n_users,
    count(*) FILTER (WHERE utilisateur_id IS NOT NULL AND signup_at IS NOT NULL AND coalesce(age, '') <> '' AND coalesce(sexe, '') <> '' AND coalesce(poids, '') <> '' AND coalesce(regime_alimentaire, '') <> '') AS n_clean
  FROM user_profiles GROUP BY regime_alimentaire
)
SELECT c.regime_alimentaire, CAST(c.n_users AS BIGINT) AS n_users, CAST(c.n_clean AS BIGINT) AS n_clean, r.regime IS NOT NULL AS resolved
FROM counts c LEFT JOIN resolved r ON r.regime = c.regime_alimentaire
