SELECT min(full_name) AS full_name, avg(units) AS avg_units
FROM (
    SELECT o.order_id, u.full_name, sum(l.quantity) AS units
    FROM order_items l
    JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
    JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
    GROUP BY ALL
) baskets
GROUP BY match_key(baskets.full_name)
