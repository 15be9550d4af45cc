SELECT o.order_code, s.vendor_name, y.refund_amount, r.rating
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
JOIN reviews r ON match_key(r.user_email) = match_key(o.user_email)
WHERE y.refund_amount > 0 AND r.rating < 3
