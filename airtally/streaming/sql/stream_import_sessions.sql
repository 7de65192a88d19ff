-- The imported sessions with typed times and their length class.
WITH imported AS @import_sessions()
SELECT session_id, customer_id, data_used_mb, started_at AS start_time, ended_at AS end_time,
       seconds AS session_duration_sec, session_type
FROM @timed(imported)
