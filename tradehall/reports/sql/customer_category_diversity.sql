SELECT u.full_name, u.email, count(DISTINCT c.name) AS categories,
       sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS spend, count(*) AS order_lines
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN categories c ON match_key(c.name) = match_key(p.category_name)
GROUP BY ALL
