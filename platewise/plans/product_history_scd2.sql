-- Validity intervals per message of each code.
WITH m AS (SELECT DISTINCT code, update_id, op, event_time FROM product_updates)
SELECT code, update_id, op,
  CAST(row_number() OVER (PARTITION BY code ORDER BY event_time, update_id) AS INTEGER) AS version,
  event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY code ORDER BY event_time, update_id) AS valid_to,
  lead(event_time) OVER (PARTITION BY code ORDER BY event_time, update_id) IS NULL AS is_current
FROM m
