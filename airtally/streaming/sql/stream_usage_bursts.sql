-- Sessions grouped by pauses of more than half an hour between starts.
WITH paused AS (
    SELECT *, lag(started_at) OVER (PARTITION BY customer_id ORDER BY started_at) AS earlier
    FROM @sessions() WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
), grouped AS (
    SELECT *, max(if(started_at <= earlier + INTERVAL 30 MINUTE, NULL, started_at))
                  OVER (PARTITION BY customer_id ORDER BY started_at) AS first_start
    FROM paused
)
SELECT customer_id, first_start, max(started_at) AS last_start, count(*) AS sessions,
       ifnull(sum(data_used_mb), 0) AS data_mb
FROM grouped GROUP BY ALL
