-- Each payment with the sessions that start from it until the next.
WITH payments AS (
    SELECT transaction_id, customer_id, amount, transaction_date,
           lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
               AS next_payment_at
    FROM @billing() WHERE customer_id IS NOT NULL AND amount > 0
)
SELECT payments.*, count(session_id) AS sessions, ifnull(sum(data_used_mb), 0) AS data_mb
FROM payments LEFT JOIN @sessions() AS used
    ON used.customer_id = payments.customer_id
    AND started_at >= transaction_date AND started_at < ifnull(next_payment_at, 'infinity')
GROUP BY ALL
