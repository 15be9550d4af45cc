SELECT o.order_code, o.total_amount AS old_total,
       coalesce(sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer), 0) AS new_total
FROM shop_orders o
LEFT JOIN order_items l ON match_key(l.order_code) = match_key(o.order_code)
GROUP BY ALL
HAVING new_total <> old_total
