SELECT c.name AS carrier_name, avg(h.delivered_at::DATE - h.shipped_at::DATE) AS avg_days,
       avg(r.rating) AS avg_rating
FROM order_items l
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN reviews r ON match_key(r.product_sku) = match_key(p.product_sku)
JOIN shipments h ON match_key(h.order_code) = match_key(l.order_code)
JOIN carriers c ON match_key(c.name) = match_key(h.carrier_name)
GROUP BY ALL
HAVING avg_days > 5
