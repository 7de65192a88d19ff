-- Revenue and transactions per customer id.
SELECT customer_id, sum(amount) AS total_revenue, count(*) AS total_transactions
FROM @billing() WHERE customer_id IS NOT NULL GROUP BY ALL
