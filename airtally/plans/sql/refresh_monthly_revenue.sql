-- Monthly revenue rebuilt over stored and new transactions, marking the months that got new ones.
WITH transactions AS (
    SELECT *, false AS is_new FROM @billing()
    UNION ALL
    SELECT *, true FROM @import_billing() ANTI JOIN src_billing_transactions USING (transaction_id)
)
SELECT customer_id, @month_of(transaction_date) AS month, sum(amount) AS total_revenue,
       count(*) AS total_transactions, bool_or(bool_or(is_new)) OVER (PARTITION BY month) AS month_refreshed
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id, month
