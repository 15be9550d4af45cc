SELECT c.name AS category_name, avg(r.rating) AS avg_rating,
       count(*) FILTER (r.rating < 3) AS low_ratings
FROM reviews r
JOIN products p ON match_key(p.product_sku) = match_key(r.product_sku)
JOIN categories c ON match_key(c.name) = match_key(p.category_name)
GROUP BY ALL
HAVING avg_rating < 3
