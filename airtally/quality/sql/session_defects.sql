-- Defective sessions per start date.
WITH numbered AS (
    SELECT *, row_number() OVER alike AS copy FROM @sessions()
    WINDOW alike AS (PARTITION BY customer_id, started_at, ended_at, data_used_mb ORDER BY session_id)
)
SELECT started_at::DATE AS start_date, count(*) AS sessions,
       count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS missing_time,
       count(*) FILTER ((start_time IS NULL) <> (started_at IS NULL) OR (end_time IS NULL) <> (ended_at IS NULL))
           AS unreadable_time,
       count(*) FILTER (ended_at < started_at) AS reversed_time,
       count(*) FILTER (ended_at = started_at) AS zero_length,
       count(*) FILTER (data_used_mb IS NULL) AS null_data,
       count(*) FILTER (data_used_mb < 0) AS negative_data,
       count(*) FILTER (customer_id IS NULL) AS null_customer,
       count(*) FILTER (copy > 1 AND customer_id IS NOT NULL AND seconds IS NOT NULL) AS logged_twice
FROM numbered GROUP BY ALL
