-- The per-customer analytics table over the given customers, transactions and sessions.
WITH billed AS (
    SELECT customer_id, sum(amount) AS amount, count(*) AS transactions,
           count(DISTINCT @month_of(transaction_date)) AS months
    FROM $2 GROUP BY ALL
), used AS (
    SELECT customer_id, sum(data_used_mb) AS megabytes, avg(ifnull(seconds, 0)) AS mean_seconds,
           count(*) AS sessions, histogram(session_type) AS by_type
    FROM @timed($3) GROUP BY ALL
)
SELECT customer_id, name AS customer_name, email, country,
       ifnull(amount, 0) AS total_revenue,
       ifnull(transactions, 0) AS total_transactions,
       ifnull(megabytes, 0) AS total_data_used_mb,
       ifnull(mean_seconds, 0) AS avg_session_duration_sec,
       ifnull(sessions, 0) AS total_sessions,
       ifnull(total_revenue::DOUBLE / months, 0) AS arpu,
       ifnull(by_type['short'], 0)::BIGINT AS short_sessions,
       ifnull(by_type['medium'], 0)::BIGINT AS medium_sessions,
       ifnull(by_type['long'], 0)::BIGINT AS long_sessions,
       total_data_used_mb::DOUBLE / sessions AS avg_data_per_session_mb,
       @value_segment(total_revenue) AS customer_segment
FROM $1 LEFT JOIN billed USING (customer_id) LEFT JOIN used USING (customer_id)
