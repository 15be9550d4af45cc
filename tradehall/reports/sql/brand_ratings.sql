SELECT b.name AS brand_name, avg(r.rating) AS avg_rating, count(*) AS reviews
FROM reviews r
JOIN products p ON match_key(p.product_sku) = match_key(r.product_sku)
JOIN brands b ON match_key(b.name) = match_key(p.brand_name)
GROUP BY ALL
HAVING count(*) > 2
