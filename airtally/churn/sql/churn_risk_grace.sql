-- The churn flag on 2026-01-01, sparing accounts of at most 30 days.
SELECT customer_id, (DATE '2026-01-01' - created_at::DATE)::INT AS account_age_days, total_revenue, total_sessions,
       if(account_age_days > 30, @churn_label(total_sessions, total_revenue), 'Active') AS churn_risk
FROM @user_analytics() JOIN @customers() USING (customer_id)
