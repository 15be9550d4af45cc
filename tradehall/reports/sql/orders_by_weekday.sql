SELECT dayname(created_at) AS weekday, count(*) AS orders
FROM shop_orders
GROUP BY ALL
