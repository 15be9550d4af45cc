SELECT p.title, c.name AS category_name, v.price
FROM product_variants v
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN categories c ON match_key(c.name) = match_key(p.category_name)
WINDOW category AS (PARTITION BY c.name)
QUALIFY v.price * count(*) OVER category > sum(v.price) OVER category
