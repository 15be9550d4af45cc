SELECT u.full_name, u.email, max(o.created_at) AS last_order_at
FROM shoppers u
LEFT JOIN shop_orders o ON match_key(o.user_email) = match_key(u.email)
GROUP BY ALL
HAVING last_order_at IS NULL OR last_order_at < TIMESTAMP '2025-06-01'
