-- Per clean product and category: the share of the category's rows with more energy, fat or salt.
WITH typed AS (
  SELECT code, product_name, categories_en,
    CASE WHEN regexp_full_match(trim(energy_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(energy_100g) AS DOUBLE) END AS energy_100g,
    CASE WHEN regexp_full_match(trim(fat_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(fat_100g) AS DOUBLE) END AS fat_100g,
    CASE WHEN regexp_full_match(trim(carbohydrates_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carbohydrates_100g) AS DOUBLE) END AS carbohydrates_100g,
    CASE WHEN regexp_full_match(trim(proteins_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(proteins_100g) AS DOUBLE) END AS proteins_100g,
    CASE WHEN regexp_full_match(trim(salt_100g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(salt_100g) AS DOUBLE) END AS salt_100g
  FROM food_products
  WHERE coalesce(product_name, '') <> '' AND coalesce(countries_en, '') <> ''
    AND coalesce(nutriscore_grade, '') <> ''
), listed AS (
  SELECT code, product_name, energy_100g, fat_100g, salt_100g,
    unnest(list_distinct(list_filter(list_transform(string_split(categories_en, ','), lambda x: trim(x)), lambda x: x <> ''))) AS category
  FROM typed
  WHERE energy_100g BETWEEN 1 AND 900 AND fat_100g BETWEEN 0 AND 100 AND carbohydrates_100g BETWEEN 0 AND 100
  AND proteins_100g BETWEEN 0 AND 100 AND salt_100g BETWEEN 0 AND 100
)
SELECT code, product_name, category, count(*) OVER (PARTITION BY category) AS n_products,
  (rank() OVER (PARTITION BY category ORDER BY energy_100g DESC) - 1) / n_products AS more_energy,
  (rank() OVER (PARTITION BY category ORDER BY fat_100g DESC) - 1) / n_products AS more_fat,
  (rank() OVER (PARTITION BY category ORDER BY salt_100g DESC) - 1) / n_products AS more_salt
FROM listed
