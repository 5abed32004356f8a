-- Each diet name: raw rows, usable rows, distinct cap sets and status.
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
), raw AS (
  SELECT regime, count(*) AS n_rows FROM diet_caps GROUP BY regime
), res AS (
  SELECT regime, count(*) AS n_res,
    count(DISTINCT concat_ws('|', max_glucides_g, max_proteines_g, max_lipides_g, max_calories)) AS n_sets
  FROM clean_diets
  WHERE max_glucides_g IS NOT NULL AND max_proteines_g IS NOT NULL AND max_lipides_g IS NOT NULL AND max_calories IS NOT NULL
  GROUP BY regime
), folded AS (
  SELECT lower(trim(regime)) AS f, count(*) AS names FROM raw GROUP BY 1
)
SELECT r.regime, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(coalesce(s.n_res, 0) AS BIGINT) AS n_resolvable,
  CAST(coalesce(s.n_sets, 0) AS BIGINT) AS n_cap_sets,
  CASE WHEN coalesce(s.n_res, 0) = 0 THEN 'malformed' WHEN s.n_sets > 1 THEN 'conflicting'
       WHEN f.names > 1 THEN 'case_variant' WHEN r.n_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM raw r LEFT JOIN res s ON s.regime = r.regime JOIN folded f ON f.f = lower(trim(r.regime))
