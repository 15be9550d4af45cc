SELECT c.name AS country_name, date_trunc('month', o.created_at)::DATE AS month,
       count(*) AS orders,
       count(*) FILTER (match_key(o.order_code) IN (SELECT match_key(l.order_code) FROM order_items l))
           AS with_lines,
       count(y.payment_id) AS paid,
       count(h.shipped_at) AS shipped,
       count(h.delivered_at) AS delivered,
       count(*) FILTER (y.refund_amount > 0) AS refunded,
       count(*) FILTER (match_key(o.order_status) = 'canceled') AS canceled
FROM shop_orders o
JOIN countries c ON match_key(c.name) = match_key(o.shipping_country_name)
LEFT JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
LEFT JOIN shipments h ON match_key(h.order_code) = match_key(o.order_code)
GROUP BY 1, 2
