-- Silences of more than 720 hours, up to the latest activity of anyone.
WITH instants AS (SELECT DISTINCT customer_id, occurred_at FROM @activity())
SELECT customer_id, occurred_at AS silent_since, occurred_at + INTERVAL 720 HOUR AS alert_at,
       lead(occurred_at) OVER (PARTITION BY customer_id ORDER BY occurred_at) AS resumed_at
FROM instants
QUALIFY ifnull(resumed_at, max(occurred_at) OVER ()) > alert_at
