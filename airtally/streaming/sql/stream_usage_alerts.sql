-- The session with which a customer's month first exceeds 1,000 MB.
WITH running AS (
    SELECT customer_id, @month_of(started_at) AS month, session_id, started_at AS crossed_at,
           sum(data_used_mb) OVER (PARTITION BY customer_id, month ORDER BY started_at, session_id) AS data_mb_at_alert
    FROM @sessions() WHERE customer_id IS NOT NULL AND started_at IS NOT NULL AND data_used_mb > 0
)
SELECT * FROM running WHERE data_mb_at_alert > 1000
QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY data_mb_at_alert) = 1
