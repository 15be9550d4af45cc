SELECT v.stock_control_unit, b.name AS brand_name, v.price, s.vendor_name, p.total_sold,
       v.stock_number
FROM product_variants v
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN brands b ON match_key(b.name) = match_key(p.brand_name)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
WHERE p.total_sold = 0 OR v.stock_number <= 10
