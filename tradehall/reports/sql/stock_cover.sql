SELECT v.stock_control_unit, v.stock_number, sum(l.quantity)::BIGINT AS recent_units,
       greatest(v.stock_number, 0)::DOUBLE * 90 / recent_units AS days_left
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
WHERE o.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 90 DAY
  AND o.created_at < TIMESTAMP '2025-07-01'
GROUP BY v.stock_control_unit, v.stock_number
HAVING recent_units > 0 AND days_left < 30
