-- Cleaning changes how customers are described, but none of their measures.
WITH cleaned AS @stage_customers(), billing AS @billing()
SELECT * FROM @analytics_of(cleaned, billing, src_network_sessions)
