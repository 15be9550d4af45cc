SELECT min(u.country_name) AS country_name
FROM shoppers u
WHERE match_key(u.country_name) IN (SELECT match_key(s.country_name) FROM sellers s)
GROUP BY match_key(u.country_name)
