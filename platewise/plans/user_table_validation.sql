-- Users with data problems and the sorted list of their issues.
WITH names AS (SELECT DISTINCT regime FROM diet_caps), near AS (
  SELECT DISTINCT lower(regexp_replace(nfc_normalize(regime), '^\s+|\s+$', '', 'g')) AS k FROM diet_caps
), tagged AS (
  SELECT u.*, n.regime AS known, nr.k AS near_key FROM user_profiles u
  LEFT JOIN names n ON n.regime = u.regime_alimentaire
  LEFT JOIN near nr ON nr.k = lower(regexp_replace(nfc_normalize(u.regime_alimentaire), '^\s+|\s+$', '', 'g'))
), labelled AS (
  SELECT utilisateur_id, list_sort(list_distinct(list_filter([
    CASE WHEN coalesce(age, '') = '' THEN 'missing_age' END,
    CASE WHEN coalesce(sexe, '') = '' THEN 'missing_sexe' END,
    CASE WHEN coalesce(poids, '') = '' THEN 'missing_poids' END,
    CASE WHEN coalesce(regime_alimentaire, '') = '' THEN 'missing_regime' END,
    CASE WHEN coalesce(age, '') <> '' AND NOT coalesce(regexp_full_match(trim(age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trunc(TRY_CAST(trim(age) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_age' END,
    CASE WHEN coalesce(poids, '') <> '' AND NOT regexp_full_match(trim(poids), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'bad_poids' END,
    CASE WHEN coalesce(sexe, '') <> '' AND sexe NOT IN ('M', 'F') THEN 'bad_sexe' END,
    CASE WHEN coalesce(regime_alimentaire, '') <> '' AND known IS NULL THEN 'unknown_diet' END,
    CASE WHEN coalesce(regime_alimentaire, '') <> '' AND known IS NULL AND near_key IS NOT NULL THEN 'near_diet' END
  ], lambda x: x IS NOT NULL))) AS issues
  FROM tagged
)
SELECT CAST(utilisateur_id AS BIGINT) AS utilisateur_id, issues FROM labelled WHERE len(issues) > 0
