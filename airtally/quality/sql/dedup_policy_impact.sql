-- Monthly totals of the billing extract under three ways of removing repeated records.
WITH marked AS (
    SELECT @month_of(transaction_date) AS month, amount,
           row_number() OVER (PARTITION BY transaction_id, customer_id, amount, currency, transaction_date) AS copy,
           row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS arrival,
           row_number() OVER (
               PARTITION BY transaction_id ORDER BY transaction_date DESC, file_name DESC, line_no DESC
           ) AS recency
    FROM @billing_records() WHERE reason IS NULL
)
SELECT month,
       count(*) FILTER (copy = 1) AS distinct_transactions,
       ifnull(sum(amount) FILTER (copy = 1), 0) AS distinct_revenue,
       count(*) FILTER (arrival = 1) AS first_transactions,
       ifnull(sum(amount) FILTER (arrival = 1), 0) AS first_revenue,
       count(*) FILTER (recency = 1) AS latest_transactions,
       ifnull(sum(amount) FILTER (recency = 1), 0) AS latest_revenue
FROM marked GROUP BY month
