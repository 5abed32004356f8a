-- Products that each diet allows at the start of each month, from the catalogue as it stood then.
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
), records AS (
  SELECT code, last_modified_t AS stamp, 0 AS kind, CAST(NULL AS BIGINT) AS update_id, 'upsert' AS op, product_name, countries_en, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
  FROM food_products WHERE code IS NOT NULL
  UNION ALL
  SELECT DISTINCT code, event_time, 1, update_id, op, product_name, countries_en, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g
  FROM product_updates
), span AS (
  SELECT min(CASE WHEN date_trunc('month', stamp) = stamp THEN stamp ELSE date_trunc('month', stamp) + INTERVAL 1 MONTH END) AS a,
    max(CASE WHEN date_trunc('month', stamp) = stamp THEN stamp ELSE date_trunc('month', stamp) + INTERVAL 1 MONTH END) AS b
  FROM records
), months AS (
  SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS month FROM span
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, code ORDER BY stamp DESC, kind DESC, update_id DESC NULLS LAST, product_name DESC NULLS LAST, countries_en DESC NULLS LAST, nutriscore_grade DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST) AS rn
  FROM months JOIN records ON stamp <= month
), merged AS (
  SELECT month, code, product_name, countries_en, nutriscore_grade, CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g, CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g, CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g, CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g, CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g, stamp AS last_event FROM ranked
  WHERE rn = 1 AND op <> 'delete' AND coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> '' AND coalesce(nutriscore_grade, '') <> ''
    AND CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END BETWEEN 1 AND 900 AND CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END BETWEEN 0 AND 100 AND CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END BETWEEN 0 AND 100
    AND CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END BETWEEN 0 AND 100
), choice AS (
  SELECT regime, month, code FROM merged JOIN resolved
    ON carbohydrates_100g <= max_glucides_g AND proteins_100g <= max_proteines_g AND fat_100g <= max_lipides_g AND energy_100g <= max_calories
), moves AS (
  SELECT coalesce(a.regime, b.regime) AS regime, coalesce(a.month, b.month + INTERVAL 1 MONTH) AS month,
    count(a.code) AS n_products, count(*) FILTER (b.code IS NULL) AS n_gained, count(*) FILTER (a.code IS NULL) AS n_lost
  FROM choice a FULL JOIN choice b ON a.regime = b.regime AND a.code = b.code AND a.month = b.month + INTERVAL 1 MONTH
  GROUP BY 1, 2
)
SELECT r.regime, CAST(m.month AS DATE) AS month, coalesce(n_products, 0) AS n_products, coalesce(n_gained, 0) AS n_gained, coalesce(n_lost, 0) AS n_lost
FROM resolved r CROSS JOIN months m LEFT JOIN moves x ON x.regime = r.regime AND x.month = m.month
