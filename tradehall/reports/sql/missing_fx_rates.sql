WITH selling AS (
    SELECT min(base_currency) AS from_currency, count(*) AS variants
    FROM product_variants
    GROUP BY match_key(base_currency)
), buying AS (
    SELECT min(c.currency_code) AS to_currency, count(*) AS shoppers
    FROM shoppers u
    JOIN countries c ON match_key(c.name) = match_key(u.country_name)
    WHERE c.currency_code IS NOT NULL
    GROUP BY match_key(c.currency_code)
), needed AS (
    SELECT *, unnest((SELECT list(buying) FROM buying), recursive := true) FROM selling
)
SELECT n.from_currency, n.to_currency, n.variants, n.shoppers
FROM needed n
WHERE NOT EXISTS (
    SELECT 1
    FROM fx_rates x
    WHERE match_key(x.from_currency) = match_key(n.from_currency)
      AND match_key(x.to_currency) = match_key(n.to_currency)
)
