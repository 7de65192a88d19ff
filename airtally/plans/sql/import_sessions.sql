-- Each session's first valid record in file order.
SELECT session_id, customer_id, data_used_mb, start_time, end_time
FROM @session_records()
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY file_name, line_no) = 1
