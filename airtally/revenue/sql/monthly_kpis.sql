-- Company-wide figures per month.
WITH months AS (
    SELECT @month_of(transaction_date) AS month, ifnull(sum(amount), 0) AS revenue,
           count(*) AS transactions, count(DISTINCT customer_id) AS billed_customers
    FROM @billing() WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.revenue::DOUBLE / this.billed_customers AS revenue_per_customer,
       if(earlier.revenue > 0, (this.revenue - earlier.revenue)::DOUBLE / earlier.revenue, NULL) AS revenue_growth,
       sum(this.revenue) OVER (PARTITION BY year(this.month) ORDER BY this.month) AS revenue_ytd
FROM months AS this LEFT JOIN months AS earlier ON earlier.month = this.month - INTERVAL 1 MONTH
