-- Raw user rows with no null field and no empty text.
SELECT * FROM user_profiles
WHERE utilisateur_id IS NOT NULL AND signup_at IS NOT NULL
  AND coalesce(age, '') <> '' AND coalesce(sexe, '') <> '' AND coalesce(poids, '') <> ''
  AND coalesce(regime_alimentaire, '') <> ''
