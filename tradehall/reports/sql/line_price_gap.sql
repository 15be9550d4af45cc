SELECT p.title, s.vendor_name,
       (l.unit_price - l.unit_price_customer)::DOUBLE / nullif(l.unit_price, 0)::DOUBLE * 100 AS gap_pct
FROM order_items l
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
