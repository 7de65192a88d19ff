-- Repeated ids in all three extracts.
WITH customers AS @customer_records(), billing AS @billing_records(), sessions AS @session_records()
SELECT * FROM @repeated_ids(customers, customer_id, name, email, country, created_at)
UNION ALL SELECT * FROM @repeated_ids(billing, transaction_id, customer_id, amount, currency, transaction_date)
UNION ALL SELECT * FROM @repeated_ids(sessions, session_id, customer_id, data_used_mb, start_time, end_time)
