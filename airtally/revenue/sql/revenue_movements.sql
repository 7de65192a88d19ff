-- Each month's change in revenue by kind of customer movement.
WITH billed AS @agg_monthly_revenue(), grid AS (
    SELECT customer_id,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM billed))::DATE AS month
    FROM (SELECT DISTINCT customer_id FROM billed)
), compared AS (
    SELECT month, greatest(ifnull(total_revenue, 0), 0) AS worth,
           ifnull(lag(worth) OVER (PARTITION BY customer_id ORDER BY month), 0) AS earlier,
           min(month) FILTER (worth > 0) OVER (PARTITION BY customer_id) AS first_paid
    FROM grid LEFT JOIN billed USING (customer_id, month)
)
SELECT month, sum(earlier) AS opening,
       sum(if(month = first_paid, worth, 0)) AS new_revenue,
       sum(if(month > first_paid AND earlier = 0, worth, 0)) AS returning_revenue,
       sum(if(worth > 0 AND earlier > 0, greatest(worth - earlier, 0), 0)) AS expansion,
       sum(if(worth > 0 AND earlier > 0, greatest(earlier - worth, 0), 0)) AS contraction,
       sum(if(worth = 0, earlier, 0)) AS lost_revenue,
       sum(worth) AS closing
FROM compared GROUP BY month
