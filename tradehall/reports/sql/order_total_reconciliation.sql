SELECT o.order_code, sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS calc_total, o.total_amount
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
GROUP BY ALL
