-- Recency, frequency and monetary scores on 2026-01-01.
WITH payers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(transaction_date)::DATE)::INT AS recency_days,
           count(*) AS frequency, sum(amount) AS monetary
    FROM @billing() SEMI JOIN src_customers USING (customer_id)
    WHERE amount > 0 AND transaction_date < DATE '2026-01-01' GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM payers
