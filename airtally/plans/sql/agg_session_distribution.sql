-- Sessions of each length class per customer id.
SELECT customer_id,
       count(*) FILTER (seconds < 60) AS short_sessions,
       count(*) FILTER (seconds BETWEEN 60 AND 299) AS medium_sessions,
       count(*) FILTER (seconds >= 300 OR seconds IS NULL) AS long_sessions
FROM @sessions() WHERE customer_id IS NOT NULL GROUP BY ALL
