-- Each month's revenue worked out afresh just before and just after every delivery.
WITH known AS (
    SELECT *, TIMESTAMP '-infinity' AS arrived, NULL AS file_name, NULL AS line_no FROM @billing()
    UNION ALL
    SELECT transaction_id, customer_id, amount, currency, transaction_date, delivered_at, file_name, line_no
    FROM @billing_records() WHERE reason IS NULL
), points AS (
    SELECT DISTINCT arrived AS delivered_at, unnest([false, true]) AS is_after FROM known WHERE file_name IS NOT NULL
), counting AS (
    SELECT delivered_at, is_after, @month_of(transaction_date) AS month, customer_id, amount,
           min(arrived) OVER (PARTITION BY delivered_at, is_after, transaction_id) = delivered_at AS is_new
    FROM points JOIN known ON arrived < delivered_at OR (is_after AND arrived = delivered_at)
    QUALIFY row_number() OVER (
        PARTITION BY delivered_at, is_after, transaction_id
        ORDER BY transaction_date DESC, arrived DESC, file_name DESC, line_no DESC
    ) = 1
), totals AS (
    SELECT delivered_at, month, ifnull(sum(amount) FILTER (NOT is_after), 0) AS revenue_before,
           ifnull(sum(amount) FILTER (is_new), 0) AS added, ifnull(sum(amount) FILTER (is_after), 0) AS revenue_after
    FROM counting WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT delivered_at, month, revenue_before, added, revenue_after - revenue_before - added AS corrected, revenue_after
FROM totals WHERE added <> 0 OR corrected <> 0
