WITH contents AS (
    SELECT DISTINCT match_key(l.order_code) AS basket, p.product_sku
    FROM order_items l
    JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
    JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY product_sku) AS holding FROM contents
)
SELECT a.product_sku AS product_a, b.product_sku AS product_b, count(*) AS baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT basket) FROM contents) / (a.holding * b.holding) AS lift
FROM held a
JOIN held b ON a.basket = b.basket AND a.product_sku < b.product_sku
GROUP BY a.product_sku, b.product_sku, a.holding, b.holding
HAVING count(*) >= 3
