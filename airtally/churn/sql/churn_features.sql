-- Churn signals on 2026-01-01.
WITH events AS (
    SELECT *, occurred_at >= DATE '2026-01-01' - 30 AS recent,
           NOT recent AND occurred_at >= DATE '2026-01-01' - 60 AS earlier
    FROM @activity() WHERE occurred_at < DATE '2026-01-01'
)
SELECT customer_id,
       (DATE '2026-01-01' - created_at::DATE)::INT AS account_age_days,
       (DATE '2026-01-01' - max(occurred_at)::DATE)::INT AS days_since_activity,
       count(*) FILTER (recent AND kind = 'session') AS sessions_30d,
       ifnull(sum(data_used_mb) FILTER (recent), 0) AS data_mb_30d,
       ifnull(sum(amount) FILTER (recent), 0) AS revenue_30d,
       count(*) FILTER (earlier AND kind = 'session') AS sessions_prev_30d,
       ifnull(sum(data_used_mb) FILTER (earlier), 0) AS data_mb_prev_30d,
       ifnull(sum(amount) FILTER (earlier), 0) AS revenue_prev_30d,
       ifnull(sum(amount), 0) AS lifetime_revenue,
       count(DISTINCT @month_of(occurred_at)) FILTER (kind = 'transaction') AS active_months,
       (sessions_30d - sessions_prev_30d) / nullif(sessions_prev_30d, 0) AS session_change
FROM @customers() LEFT JOIN events USING (customer_id)
WHERE created_at < DATE '2026-01-01'
GROUP BY customer_id, created_at
