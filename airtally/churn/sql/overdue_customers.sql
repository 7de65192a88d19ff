-- The silence before 2026-01-01 against each customer's earlier gaps.
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, occurred_at::DATE AS day FROM @activity() WHERE day < DATE '2026-01-01')
)
SELECT customer_id, count(*) AS active_days, median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS longest_gap_days,
       (DATE '2026-01-01' - max(day))::INT AS silent_days, silent_days > longest_gap_days AS overdue
FROM gaps SEMI JOIN src_customers USING (customer_id) GROUP BY customer_id HAVING count(*) >= 2
