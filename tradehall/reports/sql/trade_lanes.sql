SELECT c.name AS category_name, s.vendor_name, min(o.shipping_country_name) AS destination_country,
       s.country_name AS vendor_country, count(*) AS order_lines,
       sum(p.total_sold)::BIGINT AS sold_weight
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN categories c ON match_key(c.name) = match_key(p.category_name)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
GROUP BY c.name, s.vendor_name, s.country_name, match_key(o.shipping_country_name)
