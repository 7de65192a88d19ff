-- The rows in each of the thirteen tables after the whole job.
WITH customers AS @import_customers(), billing AS @import_billing(), sessions AS @import_sessions(), sizes AS (
    SELECT ['src_customers', 'stg_customers', 'dw_user_analytics'] AS names, count(*) AS row_count FROM customers
    UNION ALL SELECT ['src_billing_transactions', 'stg_billing'], count(*) FROM billing
    UNION ALL SELECT ['src_network_sessions', 'stg_sessions', 'session_buckets'], count(*) FROM sessions
    UNION ALL SELECT ['agg_user_revenue', 'agg_arpu'], count(DISTINCT customer_id) FROM billing
    UNION ALL SELECT ['agg_user_usage', 'agg_session_distribution'], count(DISTINCT customer_id) FROM sessions
    UNION ALL SELECT ['agg_monthly_revenue'], count(DISTINCT (customer_id, @month_of(transaction_date)))
              FROM billing WHERE customer_id IS NOT NULL
)
SELECT unnest(names) AS table_name, row_count FROM sizes
