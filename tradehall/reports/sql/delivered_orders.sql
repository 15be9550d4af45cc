SELECT order_code
FROM shipments
WHERE delivered_at IS NOT NULL
