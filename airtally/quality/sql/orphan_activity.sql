-- Activity of customer ids without a customer record.
WITH events AS (FROM @billing() UNION ALL BY NAME FROM @sessions())
SELECT customer_id, count(transaction_id) AS transactions, count(session_id) AS sessions,
       ifnull(sum(amount), 0) AS revenue, ifnull(sum(data_used_mb), 0) AS data_mb,
       min(ifnull(transaction_date, started_at)) AS first_seen, max(ifnull(transaction_date, started_at)) AS last_seen
FROM events ANTI JOIN src_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
