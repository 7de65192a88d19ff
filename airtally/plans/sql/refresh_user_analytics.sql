-- The analytics table rebuilt over stored and newly imported rows.
WITH customers AS @customers_after_import(), billing AS @billing_after_import(), sessions AS @sessions_after_import()
SELECT * FROM @analytics_of(customers, billing, sessions)
