-- Every session with its duration and length class.
SELECT session_id, customer_id, data_used_mb, start_time, end_time, seconds AS session_duration_sec, session_type
FROM @sessions()
