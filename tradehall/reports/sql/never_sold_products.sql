SELECT p.product_sku
FROM product_variants v
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
EXCEPT
SELECT p.product_sku
FROM order_items l
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
