-- Customers with much data and almost no revenue.
SELECT customer_id, customer_name, email, country, total_data_used_mb, total_revenue, total_sessions, arpu
FROM @user_analytics() WHERE total_data_used_mb > 10000 AND total_revenue < 500
