SELECT min(y.method_type) AS method_type, sum(y.refund_amount) AS refunded
FROM payments y
GROUP BY match_key(y.method_type)
