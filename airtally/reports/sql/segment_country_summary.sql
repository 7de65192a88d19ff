-- Totals by country and segment, with all subtotals.
SELECT country, customer_segment, count(*) AS customers,
       ifnull(sum(total_revenue), 0) AS total_revenue,
       ifnull(sum(total_data_used_mb), 0) AS total_data_used_mb,
       count(*) FILTER (churn_risk = 'High Risk') AS high_risk_customers
FROM (
    SELECT * REPLACE (ifnull(country, 'Nigeria') AS country), @churn_label(total_sessions, total_revenue) AS churn_risk
    FROM @user_analytics()
)
GROUP BY CUBE (country, customer_segment)
