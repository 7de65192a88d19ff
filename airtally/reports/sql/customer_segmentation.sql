-- Every customer's value segment.
SELECT customer_id, customer_name, email, country, total_revenue, total_transactions, arpu, customer_segment
FROM @user_analytics()
