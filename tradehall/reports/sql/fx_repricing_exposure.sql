SELECT *, at_current_rate - charged AS difference
FROM (
    SELECT x.from_currency, x.to_currency, count(*) AS order_lines,
           sum(l.quantity::DECIMAL(20, 0) * l.unit_price_customer) AS charged,
           sum(l.quantity * round(l.unit_price::DECIMAL(20, 2) * x.rate, 2)) AS at_current_rate
    FROM order_items l
    JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
    JOIN fx_rates x
      ON match_key(x.from_currency) = match_key(v.base_currency)
     AND match_key(x.to_currency) = match_key(l.customer_currency)
    GROUP BY ALL
)
