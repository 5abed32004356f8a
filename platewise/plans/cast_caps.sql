-- Complete diet rows with separator-free caps read as 32-bit ints (integer part of a plain decimal).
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
