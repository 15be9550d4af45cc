WITH activity AS (
    SELECT u.user_id, o.created_at,
           date_trunc('month', min(o.created_at) OVER (PARTITION BY u.user_id))::DATE AS cohort
    FROM shop_orders o
    JOIN shoppers u ON match_key(u.email) = match_key(o.user_email)
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS members FROM activity GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, created_at::DATE)::INTEGER AS months_later,
       count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / members * 100 AS retained_pct
FROM activity
JOIN sizes USING (cohort)
GROUP BY cohort, months_later, members
