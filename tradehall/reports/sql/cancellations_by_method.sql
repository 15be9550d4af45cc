SELECT min(y.method_type) AS method_type, count(*) AS cancellations
FROM shop_orders o
JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
WHERE match_key(o.order_status) = match_key('CANCELED')
GROUP BY match_key(y.method_type)
