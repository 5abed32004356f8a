-- Complete diet rows with every ';' removed from the four caps.
SELECT regime, replace(max_glucides_g, ';', '') AS max_glucides_g,
  replace(max_proteines_g, ';', '') AS max_proteines_g, replace(max_lipides_g, ';', '') AS max_lipides_g,
  replace(max_calories, ';', '') AS max_calories
FROM diet_caps
WHERE regime IS NOT NULL AND max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL
  AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
