SELECT min(h.carrier_name) AS carrier_name, count(*) AS deliveries
FROM shipments h
WHERE h.delivered_at IS NOT NULL
GROUP BY match_key(h.carrier_name)
HAVING deliveries > 2
