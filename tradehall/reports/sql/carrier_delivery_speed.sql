SELECT c.name AS carrier_name, count(*) AS deliveries,
       avg(h.delivered_at::DATE - h.shipped_at::DATE) AS avg_days, c.delivery_speed_category
FROM shipments h
JOIN carriers c ON match_key(c.name) = match_key(h.carrier_name)
WHERE h.delivered_at IS NOT NULL
GROUP BY ALL
