-- Revenue by top percent of customers.
WITH ranked AS (
    SELECT total_revenue, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS place, count(*) OVER () AS n
    FROM @user_analytics()
), percents AS (
    SELECT ceil(100 * place / n)::INT AS top_percent, count(*) AS customers,
           sum(total_revenue) AS revenue, min(total_revenue) AS min_revenue
    FROM ranked GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM percents
