SELECT o.order_code,
       CASE WHEN y.amount IS NULL THEN 'UNPAID'
            WHEN count(l.quantity) = 0 THEN 'NO_LINES'
            WHEN bool_or(match_key(l.customer_currency) <> match_key(y.currency))
                THEN 'CURRENCY_DIFFERS'
            WHEN y.amount < sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) THEN 'UNDERPAID'
            WHEN y.amount > sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) THEN 'OVERPAID'
       END AS issue,
       coalesce(sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer), 0) AS due,
       y.amount AS paid
FROM shop_orders o
LEFT JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
LEFT JOIN order_items l ON match_key(l.order_code) = match_key(o.order_code)
WHERE y.amount IS NOT NULL OR l.quantity IS NOT NULL
GROUP BY o.order_code, y.amount
HAVING issue IS NOT NULL
