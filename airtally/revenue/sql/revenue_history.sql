-- Each customer's unbroken series of monthly revenue.
WITH billed AS @agg_monthly_revenue(), series AS (
    SELECT customer_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM billed GROUP BY customer_id
)
SELECT customer_id, month, ifnull(total_revenue, 0) AS revenue,
       revenue - lag(revenue) OVER own AS revenue_change,
       avg(revenue) OVER (own ROWS 2 PRECEDING) AS avg_revenue_3m,
       sum(revenue) OVER own AS cumulative_revenue
FROM series LEFT JOIN billed USING (customer_id, month)
WINDOW own AS (PARTITION BY customer_id ORDER BY month)
