-- An account of every delivered record, per table.
WITH customer_records AS @customer_records(),
     billing_records AS @billing_records(),
     session_records AS @session_records()
SELECT * FROM @import_counts(customer_records, src_customers, customer_id)
UNION ALL SELECT * FROM @import_counts(billing_records, src_billing_transactions, transaction_id)
UNION ALL SELECT * FROM @import_counts(session_records, src_network_sessions, session_id)
