SELECT category_name, revenue,
       revenue::DOUBLE / nullif((SELECT sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer)
                                 FROM order_items l), 0)::DOUBLE * 100 AS share_pct
FROM (
    SELECT c.name AS category_name, sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS revenue
    FROM order_items l
    JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
    JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
    JOIN categories c ON match_key(c.name) = match_key(p.category_name)
    GROUP BY ALL
)
