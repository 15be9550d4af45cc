WITH RECURSIVE subtrees AS (
    SELECT name AS top, name AS member FROM categories
    UNION
    SELECT t.top, c.name
    FROM subtrees t
    JOIN categories c ON match_key(c.parent_name) = match_key(t.member)
)
SELECT t.top AS category_name, count(DISTINCT t.member) AS categories,
       count(DISTINCT p.product_id) AS products, coalesce(sum(l.quantity), 0)::BIGINT AS units,
       coalesce(sum(l.quantity::DECIMAL(20, 0) * l.unit_price), 0) AS revenue
FROM subtrees t
LEFT JOIN products p ON match_key(p.category_name) = match_key(t.member)
LEFT JOIN product_variants v ON match_key(v.product_sku) = match_key(p.product_sku)
LEFT JOIN order_items l ON match_key(l.stock_control_unit) = match_key(v.stock_control_unit)
GROUP BY ALL
