-- The rows in each staging copy.
SELECT 'stg_customers' AS target_table, 'src_customers' AS source_table, count(*) AS row_count FROM src_customers
UNION ALL SELECT 'stg_billing', 'src_billing_transactions', count(*) FROM src_billing_transactions
UNION ALL SELECT 'stg_sessions', 'src_network_sessions', count(*) FROM src_network_sessions
