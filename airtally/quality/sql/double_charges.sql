-- Payments within a minute of the last one of the same customer and amount.
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, customer_id, amount, transaction_date,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) / 1e6 AS seconds_apart
FROM @billing() WHERE customer_id IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY transaction_date, transaction_id)
QUALIFY seconds_apart <= 60
