SELECT u.full_name, u.email, sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS spend
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
WHERE match_key(u.country_name) = match_key('Türkiye')
GROUP BY ALL
HAVING spend > 1000
