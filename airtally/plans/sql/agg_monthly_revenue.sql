-- Revenue and transactions per customer id and month.
SELECT customer_id, @month_of(transaction_date) AS month, sum(amount) AS total_revenue, count(*) AS total_transactions
FROM @billing() WHERE customer_id IS NOT NULL GROUP BY ALL
