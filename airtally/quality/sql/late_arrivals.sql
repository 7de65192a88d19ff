-- How long after the event each id's first valid record was delivered.
WITH records AS (
    SELECT 'billing' AS source, transaction_id AS id, file_name, line_no, delivered_at, transaction_date AS occurred_at
    FROM @billing_records() WHERE reason IS NULL
    UNION ALL
    SELECT 'sessions', session_id, file_name, line_no, delivered_at, @instant(start_time)
    FROM @session_records() WHERE reason IS NULL
), firsts AS (
    SELECT *, delivered_at::DATE - occurred_at::DATE AS lag_days FROM records
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY file_name, line_no) = 1
)
SELECT source, delivered_at::DATE AS delivery_date, @month_of(occurred_at) AS event_month,
       count(*) AS records, count(*) FILTER (lag_days > 7) AS late_records, max(lag_days)::INT AS max_lag_days
FROM firsts WHERE occurred_at IS NOT NULL GROUP BY ALL
