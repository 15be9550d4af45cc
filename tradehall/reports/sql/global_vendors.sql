SELECT s.vendor_name, s.country_name, count(DISTINCT match_key(o.shipping_country_name)) AS countries
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
GROUP BY ALL
HAVING countries > 3
