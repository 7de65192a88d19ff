-- Monthly revenue over each transaction's most recent record.
SELECT customer_id, @month_of(transaction_date) AS month, sum(amount) AS total_revenue, count(*) AS total_transactions
FROM @stage_billing() WHERE customer_id IS NOT NULL GROUP BY ALL
