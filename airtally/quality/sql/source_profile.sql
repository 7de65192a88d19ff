-- The profiles of all fifteen source columns.
SELECT * FROM @column_profile(src_customers, customer_id, false)
UNION ALL FROM @column_profile(src_customers, name, true)
UNION ALL FROM @column_profile(src_customers, email, true)
UNION ALL FROM @column_profile(src_customers, country, true)
UNION ALL FROM @column_profile(src_customers, created_at, false)
UNION ALL FROM @column_profile(src_billing_transactions, transaction_id, false)
UNION ALL FROM @column_profile(src_billing_transactions, customer_id, false)
UNION ALL FROM @column_profile(src_billing_transactions, amount, false)
UNION ALL FROM @column_profile(src_billing_transactions, currency, true)
UNION ALL FROM @column_profile(src_billing_transactions, transaction_date, false)
UNION ALL FROM @column_profile(src_network_sessions, session_id, false)
UNION ALL FROM @column_profile(src_network_sessions, customer_id, false)
UNION ALL FROM @column_profile(src_network_sessions, data_used_mb, false)
UNION ALL FROM @column_profile(src_network_sessions, start_time, true)
UNION ALL FROM @column_profile(src_network_sessions, end_time, true)
