-- Complete users with typed id, age (integer part) and weight (plain decimal).
SELECT CAST(utilisateur_id AS BIGINT) AS utilisateur_id,
    CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(CAST(trim(age) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS age,
    sexe,
    CASE WHEN regexp_full_match(trim(poids), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(poids) AS DOUBLE) END AS poids,
    regime_alimentaire
  FROM user_profiles
  WHERE utilisateur_id IS NOT NULL AND signup_at IS NOT NULL
    AND coalesce(age, '') <> '' AND coalesce(sexe, '') <> '' AND coalesce(poids, '') <> ''
    AND coalesce(regime_alimentaire, '') <> ''
