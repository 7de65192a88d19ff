-- Every customer's churn flag.
SELECT customer_id, customer_name, email, country, total_revenue, total_sessions, arpu,
       @churn_label(total_sessions, total_revenue) AS churn_risk
FROM @user_analytics()
