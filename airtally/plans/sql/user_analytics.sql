-- The analytics table over the source tables as they are.
WITH billing AS @billing()
SELECT * FROM @analytics_of(src_customers, billing, src_network_sessions)
