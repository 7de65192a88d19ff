-- The ten customers with the most revenue.
SELECT customer_id, customer_name, email, country, total_revenue, total_transactions
FROM @user_analytics() ORDER BY total_revenue DESC, customer_id LIMIT 10
