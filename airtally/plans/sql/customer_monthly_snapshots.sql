-- Totals and labels at each month end of 2025.
WITH months AS (
    SELECT customer_id, created_at, make_date(2025, unnest(range(1, 13)), 1) AS month FROM @customers()
), totals AS (
    SELECT month, months.customer_id, ifnull(sum(amount), 0) AS total_revenue,
           count(*) FILTER (kind = 'session') AS total_sessions
    FROM months
    LEFT JOIN @activity() AS event ON event.customer_id = months.customer_id AND occurred_at < month + INTERVAL 1 MONTH
    WHERE created_at < month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, @value_segment(total_revenue) AS customer_segment, @churn_label(total_sessions, total_revenue) AS churn_risk,
       lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY month) AS previous_segment
FROM totals
