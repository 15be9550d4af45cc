SELECT p.product_sku, p.total_sold AS old_total_sold,
       coalesce(sum(l.quantity), 0)::BIGINT AS new_total_sold
FROM products p
LEFT JOIN product_variants v ON match_key(v.product_sku) = match_key(p.product_sku)
LEFT JOIN order_items l ON match_key(l.stock_control_unit) = match_key(v.stock_control_unit)
GROUP BY ALL
HAVING new_total_sold IS DISTINCT FROM old_total_sold
