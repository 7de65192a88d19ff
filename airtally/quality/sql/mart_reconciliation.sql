-- Source totals split by kind of customer, against the analytics table.
WITH parts AS (
    SELECT customer_id, unnest(['revenue', 'transactions']) AS measure, unnest([amount, 1]) AS part
    FROM src_billing_transactions
    UNION ALL
    SELECT customer_id, unnest(['data_used_mb', 'sessions']), unnest([data_used_mb, 1]) FROM src_network_sessions
), mart AS (
    SELECT unnest(['revenue', 'transactions', 'data_used_mb', 'sessions']) AS measure,
           unnest([sum(total_revenue), sum(total_transactions)::BIGINT,
                   sum(total_data_used_mb), sum(total_sessions)::BIGINT]) AS total
    FROM @user_analytics()
)
SELECT measure, ifnull(sum(part), 0) AS source_total,
       ifnull(sum(part) FILTER (parts.customer_id IS NULL), 0) AS null_customer,
       ifnull(sum(part) FILTER (parts.customer_id IS NOT NULL AND known.customer_id IS NULL), 0) AS unknown_customer,
       ifnull(total, 0) AS in_mart, source_total - null_customer - unknown_customer - in_mart AS unexplained
FROM mart LEFT JOIN parts USING (measure) LEFT JOIN src_customers AS known ON known.customer_id = parts.customer_id
GROUP BY measure, total
