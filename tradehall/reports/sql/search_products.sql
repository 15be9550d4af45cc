SELECT title, vendor_name
FROM products
WHERE match_key(title) LIKE '%samsung%'
