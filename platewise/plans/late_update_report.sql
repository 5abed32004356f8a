-- Messages that arrived more than an hour after they were made.
WITH m AS (SELECT DISTINCT * FROM product_updates), d AS (
  SELECT *, epoch_us(ingested_at) - epoch_us(event_time) AS us FROM m
)
SELECT update_id, code, op, event_time, ingested_at, CAST(floor(us / 1000000) AS BIGINT) AS delay_seconds
FROM d WHERE us > CAST(3600000000 AS BIGINT)
