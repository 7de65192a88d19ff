-- Distinct customers on each day and in the 30 days ending with it.
WITH active AS (
    SELECT DISTINCT customer_id, started_at::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM @sessions() WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS usage_date FROM active
)
SELECT usage_date,
       count(*) FILTER (day = usage_date) AS active_customers,
       count(DISTINCT customer_id) AS active_30d,
       count(*) FILTER (first_day = usage_date) AS first_time_customers,
       active_customers / nullif(active_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN usage_date - 29 AND usage_date
GROUP BY usage_date
