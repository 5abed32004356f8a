-- Per code, its latest message by edit time (ties: larger id) and message count.
WITH m AS (SELECT DISTINCT * FROM product_updates), r AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY event_time DESC, update_id DESC) AS rn,
    count(*) OVER (PARTITION BY code) AS n_updates
  FROM m
)
SELECT code, update_id, op, event_time, product_name, countries_en, nutriscore_grade, energy_100g, fat_100g, carbohydrates_100g, proteins_100g, salt_100g, CAST(n_updates AS BIGINT) AS n_updates FROM r WHERE rn = 1
