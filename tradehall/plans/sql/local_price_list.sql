SELECT v.stock_control_unit, v.currency,
       round(v.price::DECIMAL(20, 2) * x.rate, 2)::DECIMAL(38, 2) AS local_price
FROM (
    SELECT *, unnest((
        SELECT list(code)
        FROM (
            SELECT min(currency_code) AS code
            FROM countries
            WHERE currency_code IS NOT NULL
            GROUP BY match_key(currency_code)
        )
    )) AS currency
    FROM product_variants
) v
LEFT JOIN fx_rates x
       ON match_key(x.from_currency) = match_key(v.base_currency)
      AND match_key(x.to_currency) = match_key(v.currency)
