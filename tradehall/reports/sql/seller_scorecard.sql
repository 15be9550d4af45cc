WITH seller_orders AS (
    SELECT s.vendor_id, o.order_code, sum(l.quantity) AS units
    FROM order_items l
    JOIN shop_orders o ON match_key(o.order_code) = match_key(l.order_code)
    JOIN product_variants v ON match_key(v.stock_control_unit) = match_key(l.stock_control_unit)
    JOIN products p ON match_key(p.product_sku) = match_key(v.product_sku)
    JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
    GROUP BY ALL
), trade AS (
    SELECT o.vendor_id, sum(o.units) AS units, count(*) AS orders,
           count(*) FILTER (y.refund_amount > 0) AS refunded_orders,
           avg(h.delivered_at::DATE - h.shipped_at::DATE) AS avg_days
    FROM seller_orders o
    LEFT JOIN payments y ON match_key(y.order_code) = match_key(o.order_code)
    LEFT JOIN shipments h ON match_key(h.order_code) = match_key(o.order_code)
    GROUP BY ALL
), listed AS (
    SELECT s.vendor_id, count(DISTINCT p.product_id) AS products, count(r.rating) AS reviews,
           avg(r.rating) AS avg_rating
    FROM products p
    JOIN sellers s ON match_key(s.vendor_name) = match_key(p.vendor_name)
    LEFT JOIN reviews r ON match_key(r.product_sku) = match_key(p.product_sku)
    GROUP BY ALL
)
SELECT s.vendor_name, coalesce(listed.products, 0) AS products,
       coalesce(trade.units, 0)::BIGINT AS units, coalesce(trade.orders, 0) AS orders,
       coalesce(trade.refunded_orders, 0) AS refunded_orders, trade.avg_days,
       coalesce(listed.reviews, 0) AS reviews, listed.avg_rating
FROM sellers s
LEFT JOIN trade USING (vendor_id)
LEFT JOIN listed USING (vendor_id)
