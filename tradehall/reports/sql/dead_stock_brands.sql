SELECT b.name AS brand_name, p.total_sold, sum(v.stock_number)::BIGINT AS idle_stock
FROM product_variants v
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN brands b ON match_key(b.name) = match_key(p.brand_name)
WHERE p.total_sold = 0
GROUP BY ALL
HAVING idle_stock > 100
