SELECT c.name AS carrier_name, count(*) AS undelivered
FROM shipments h
JOIN carriers c ON match_key(c.name) = match_key(h.carrier_name)
WHERE h.delivered_at IS NULL
GROUP BY ALL
HAVING undelivered > 2
