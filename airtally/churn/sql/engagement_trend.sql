-- The slope of weekly sessions over the thirteen weeks before 2026-01-01.
WITH weekly AS (
    SELECT customer_id, (started_at::DATE - DATE '2025-10-02') // 7 AS week, count(*) AS started
    FROM @sessions() WHERE started_at >= DATE '2025-10-02' AND started_at < DATE '2026-01-01' GROUP BY ALL
)
SELECT customer_id, ifnull(sum(started), 0)::BIGINT AS sessions, count(week) AS active_weeks,
       ifnull(sum((week - 6) * started), 0) / 182 AS slope,
       CASE sign(slope) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END AS trend
FROM src_customers LEFT JOIN weekly USING (customer_id) GROUP BY customer_id
