-- Activity and revenue of each sign-up month by months since.
WITH cohorts AS (
    SELECT customer_id, @month_of(created_at) AS signup_month, count(*) OVER (PARTITION BY signup_month) AS cohort_size
    FROM @customers()
)
SELECT signup_month, date_diff('month', signup_month, @month_of(occurred_at))::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       ifnull(sum(amount), 0) AS revenue
FROM cohorts JOIN @activity() USING (customer_id)
WHERE occurred_at >= signup_month
GROUP BY signup_month, months_since, cohort_size
