-- How soon each month's new customers first used the network and paid.
WITH firsts AS (
    SELECT created_at,
           min(occurred_at) FILTER (kind = 'session' AND occurred_at >= created_at) AS used_at,
           min(occurred_at) FILTER (amount > 0 AND occurred_at >= created_at) AS paid_at,
           created_at + INTERVAL 720 HOUR AS deadline
    FROM @customers() LEFT JOIN @activity() USING (customer_id) GROUP BY customer_id, created_at
)
SELECT @month_of(created_at) AS signup_month, count(*) AS customers,
       count(*) FILTER (used_at < deadline) AS used_in_30d,
       count(*) FILTER (paid_at < deadline) AS paid_in_30d,
       count(*) FILTER (used_at < deadline AND paid_at < deadline) AS both_in_30d,
       count(*) FILTER (paid_at IS NULL) AS never_paid,
       median(paid_at::DATE - created_at::DATE)::DOUBLE AS median_days_to_payment
FROM firsts GROUP BY ALL
