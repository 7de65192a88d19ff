-- Sessions at more than ten times their customer's median rate.
WITH rated AS (
    SELECT session_id, customer_id, data_used_mb, (data_used_mb * 100)::BIGINT * 10000 // seconds AS bytes_per_sec
    FROM @sessions() WHERE customer_id IS NOT NULL AND data_used_mb > 0 AND seconds >= 1
), usual AS (
    SELECT customer_id, list(bytes_per_sec ORDER BY bytes_per_sec)[(count(*) + 1) // 2] AS median_bytes_per_sec
    FROM rated GROUP BY customer_id HAVING count(*) >= 10
)
SELECT rated.*, median_bytes_per_sec
FROM rated JOIN usual USING (customer_id) WHERE bytes_per_sec > 10 * median_bytes_per_sec
