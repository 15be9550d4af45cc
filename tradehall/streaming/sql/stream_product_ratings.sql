SELECT product_sku, count(*) AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (rating < 3) AS low_ratings, max(created_at) AS last_review_at
FROM (
    SELECT p.product_sku, r.rating, r.created_at
    FROM reviews r
    JOIN products p ON match_key(p.product_sku) = match_key(r.product_sku)
    WHERE r.rating BETWEEN 1 AND 5
    QUALIFY r.review_id = min(r.review_id) OVER (PARTITION BY p.product_id, match_key(r.user_email))
)
GROUP BY ALL
