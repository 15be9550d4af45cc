SELECT name AS label, 'category' AS kind FROM categories
UNION ALL
SELECT name, 'brand' FROM brands
