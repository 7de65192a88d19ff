-- Data, mean duration and sessions per customer id.
SELECT customer_id, sum(data_used_mb) AS total_data_used_mb,
       avg(ifnull(seconds, 0)) AS avg_session_duration_sec, count(*) AS total_sessions
FROM @sessions() WHERE customer_id IS NOT NULL GROUP BY ALL
