-- Every customer's totals and labels.
SELECT customer_id, total_revenue, total_transactions, total_data_used_mb, total_sessions, customer_segment,
       @churn_label(total_sessions, total_revenue) AS churn_risk,
       customer_id IN (SELECT customer_id FROM @revenue_usage_mismatch()) AS mismatch
FROM @user_analytics()
