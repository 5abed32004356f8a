-- The change feed with each message once.
SELECT DISTINCT * FROM product_updates
