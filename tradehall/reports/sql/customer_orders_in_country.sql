SELECT u.full_name, u.country_name, o.order_code
FROM shop_orders o
JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
WHERE match_key(u.country_name) = match_key('Almanya')
