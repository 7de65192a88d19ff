-- Transactions and sessions with a readable start, where they name a customer.
SELECT customer_id, transaction_date AS occurred_at, 'transaction' AS kind, amount, NULL AS data_used_mb
FROM @billing() WHERE customer_id IS NOT NULL
UNION ALL
SELECT customer_id, started_at, 'session', NULL, data_used_mb
FROM @sessions() WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
