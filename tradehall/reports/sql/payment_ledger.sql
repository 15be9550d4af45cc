SELECT order_code, method_type, amount, 'paid' AS kind
FROM payments
WHERE refund_amount = 0 AND amount > 0
UNION ALL
SELECT order_code, method_type, refund_amount, 'refunded'
FROM payments
WHERE refund_amount > 0
