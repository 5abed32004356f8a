-- The diet table as text after a round trip through headed CSV; empty text reads as null.
SELECT nullif(regime, '') AS regime, nullif(max_glucides_g, '') AS max_glucides_g,
  nullif(max_proteines_g, '') AS max_proteines_g, nullif(max_lipides_g, '') AS max_lipides_g,
  nullif(max_calories, '') AS max_calories
FROM diet_caps
