-- The analytics table over nothing but the imported extracts.
WITH customers AS @import_customers(), billing AS @import_billing(), sessions AS @import_sessions()
SELECT * FROM @analytics_of(customers, billing, sessions)
