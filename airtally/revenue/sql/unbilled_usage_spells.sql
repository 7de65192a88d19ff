-- Runs of at least two months with usage and no revenue.
WITH unbilled AS (
    SELECT customer_id, @month_of(occurred_at) AS month,
           count(*) FILTER (kind = 'session') AS started, sum(data_used_mb) AS used
    FROM @activity() GROUP BY customer_id, month HAVING used > 0 AND ifnull(sum(amount), 0) <= 0
), marked AS (
    SELECT *, lag(month) OVER (PARTITION BY customer_id ORDER BY month) + INTERVAL 1 MONTH = month AS continues
    FROM unbilled
), spells AS (
    SELECT *, max(if(continues, NULL, month)) OVER (PARTITION BY customer_id ORDER BY month) AS first_month FROM marked
)
SELECT customer_id, first_month, max(month) AS last_month, count(*)::INT AS months,
       sum(started)::BIGINT AS sessions, sum(used) AS data_mb
FROM spells GROUP BY customer_id, first_month HAVING count(*) >= 2
