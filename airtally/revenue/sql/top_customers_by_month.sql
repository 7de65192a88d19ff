-- The top ten of each month's full ranking, with their place the month before.
WITH ranked AS (
    SELECT month, customer_id, name, ifnull(total_revenue, 0) AS revenue,
           row_number() OVER (PARTITION BY month ORDER BY revenue DESC, customer_id) AS place
    FROM @agg_monthly_revenue() JOIN src_customers USING (customer_id)
)
SELECT this.month, this.place, this.customer_id, this.name AS customer_name, this.revenue,
       earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.customer_id = this.customer_id AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 10
