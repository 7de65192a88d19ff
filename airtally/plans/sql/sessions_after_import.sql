FROM src_network_sessions UNION ALL FROM @import_sessions() ANTI JOIN src_network_sessions USING (session_id)
