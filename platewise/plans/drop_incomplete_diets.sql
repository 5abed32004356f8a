-- Diet rows with no null among the name and the four caps.
SELECT regime, max_glucides_g, max_proteines_g, max_lipides_g, max_calories
FROM diet_caps
WHERE regime IS NOT NULL AND max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL
  AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
