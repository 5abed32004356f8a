-- Codes holding at least 0.1% of all catalogue rows (exact counts).
SELECT code, CAST(count(*) AS DOUBLE) AS est_rows FROM food_products WHERE code IS NOT NULL
GROUP BY code HAVING count(*) >= 0.001 * (SELECT count(*) FROM food_products)
