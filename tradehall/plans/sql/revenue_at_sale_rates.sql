WITH quotes AS (
    SELECT match_key(from_currency) AS currency, valid_from, arg_max(rate, quote_id) AS rate
    FROM fx_rate_history
    WHERE match_key(to_currency) = 'usd'
    GROUP BY ALL
), sales AS (
    SELECT s.vendor_name, o.created_at, y.refund_amount, l.quantity, l.unit_price_customer,
           match_key(l.customer_currency) AS currency
    FROM order_items l
    JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
    JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
    JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
    JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
    LEFT JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
), converted AS (
    SELECT sales.*, quantity * round(unit_price_customer::DECIMAL(20, 2) * q.rate, 2) AS usd
    FROM sales
    ASOF LEFT JOIN quotes q ON q.currency = sales.currency AND sales.created_at >= q.valid_from
)
SELECT vendor_name, date_trunc('month', created_at)::DATE AS month, count(*) AS order_lines,
       count(*) FILTER (usd IS NULL) AS unconverted_lines, coalesce(sum(usd), 0) AS revenue_usd,
       coalesce(sum(usd) FILTER (refund_amount > 0), 0) AS refunded_usd
FROM converted
GROUP BY ALL
