SELECT b.name AS brand_name, sum(v.stock_number::DECIMAL(20, 0) * v.price) AS inventory_value
FROM product_variants v
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN brands b ON match_key(b.name) = match_key(p.brand_name)
GROUP BY ALL
