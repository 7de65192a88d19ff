-- Sessions with typed times, and 0 for missing usage or an unknown duration.
SELECT session_id, customer_id, ifnull(data_used_mb, 0) AS data_used_mb,
       started_at AS start_time, ended_at AS end_time, ifnull(seconds, 0) AS session_duration_sec
FROM @sessions()
