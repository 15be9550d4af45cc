SELECT c.name AS category_name, date_trunc('month', o.created_at)::DATE AS month,
       sum(l.quantity)::BIGINT AS units,
       coalesce(sum(l.quantity * round(l.unit_price_customer::DECIMAL(20, 2) * x.rate, 2)), 0)
           AS revenue_usd,
       count(*) FILTER (x.rate IS NULL) AS unconverted_lines
FROM order_items l
JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
JOIN categories c ON match_key(c.name) = match_key(p.category_name)
LEFT JOIN fx_rates x
       ON match_key(x.from_currency) = match_key(l.customer_currency)
      AND match_key(x.to_currency) = 'usd'
GROUP BY ALL
