SELECT * FROM @timed(src_network_sessions)
