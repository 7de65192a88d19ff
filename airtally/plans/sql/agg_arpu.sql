-- Revenue per month with a transaction, per customer id.
SELECT customer_id, sum(amount) AS total_revenue, count(DISTINCT @month_of(transaction_date)) AS active_months,
       total_revenue::DOUBLE / active_months AS arpu
FROM @billing() WHERE customer_id IS NOT NULL GROUP BY customer_id
