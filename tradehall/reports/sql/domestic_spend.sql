SELECT min(u.full_name) AS full_name, min(u.country_name) AS country_name,
       sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS spend
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
WHERE match_key(u.country_name) = match_key(s.country_name)
GROUP BY match_key(u.full_name), match_key(u.country_name)
