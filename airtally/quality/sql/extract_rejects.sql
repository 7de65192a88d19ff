-- Every invalid record with its reason.
SELECT 'customers' AS source, file_name, line_no, line, reason FROM @customer_records() WHERE reason IS NOT NULL
UNION ALL SELECT 'billing', file_name, line_no, line, reason FROM @billing_records() WHERE reason IS NOT NULL
UNION ALL SELECT 'sessions', file_name, line_no, line, reason FROM @session_records() WHERE reason IS NOT NULL
