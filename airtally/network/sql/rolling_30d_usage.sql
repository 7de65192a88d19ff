-- Daily usage per customer with its 30-day totals.
WITH days AS (
    SELECT customer_id, started_at::DATE AS usage_date, count(*) AS sessions, ifnull(sum(data_used_mb), 0) AS data_mb
    FROM @sessions() WHERE customer_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
)
SELECT this.*, sum(near.sessions)::BIGINT AS sessions_30d, sum(near.data_mb) AS data_mb_30d, count(*) AS active_days_30d
FROM days AS this JOIN days AS near
    ON near.customer_id = this.customer_id AND this.usage_date - near.usage_date BETWEEN 0 AND 29
GROUP BY ALL
