-- Every table's figures before and after the extracts are imported.
WITH customers AS @customers_after_import(), billing AS @billing_after_import(), sessions AS @sessions_after_import()
SELECT 1 AS run_no, * FROM @table_figures(src_customers, src_billing_transactions, src_network_sessions)
UNION ALL SELECT 2, * FROM @table_figures(customers, billing, sessions)
