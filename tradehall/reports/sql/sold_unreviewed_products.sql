SELECT p.title, s.vendor_name
FROM products p
JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
WHERE p.total_sold > 0
  AND match_key(p.product_sku) NOT IN (SELECT match_key(r.product_sku) FROM reviews r)
