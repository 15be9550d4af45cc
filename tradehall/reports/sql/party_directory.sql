SELECT min(p.name) AS name, min(p.location) AS location, p.role
FROM (
    SELECT full_name AS name, country_name AS location, 'customer' AS role FROM shoppers
    UNION ALL
    SELECT vendor_name, country_name, 'vendor' FROM sellers
    UNION ALL
    SELECT name, 'logistics hub', 'carrier' FROM carriers
) p
GROUP BY match_key(p.name), match_key(p.location), p.role
