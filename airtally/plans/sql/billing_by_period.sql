-- The stored and newly imported transactions of one period.
FROM @billing_after_import() WHERE transaction_date >= '2025-12-15' AND transaction_date < '2026-02-01'
