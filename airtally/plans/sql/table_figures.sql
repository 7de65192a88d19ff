-- The rows and revenue of every source and warehouse table over the given customers, transactions and sessions.
SELECT unnest(['src_customers', 'stg_customers']) AS table_name, count(*) AS row_count, NULL AS revenue FROM $1
UNION ALL SELECT unnest(['src_billing_transactions', 'stg_billing']), count(*), ifnull(sum(amount), 0) FROM $2
UNION ALL SELECT unnest(['src_network_sessions', 'stg_sessions', 'session_buckets']), count(*), NULL FROM $3
UNION ALL SELECT unnest(['agg_user_usage', 'agg_session_distribution']), count(DISTINCT customer_id), NULL FROM $3
UNION ALL SELECT unnest(['agg_user_revenue', 'agg_arpu']), count(DISTINCT customer_id), ifnull(sum(amount), 0)
          FROM $2 WHERE customer_id IS NOT NULL
UNION ALL SELECT 'agg_monthly_revenue', count(DISTINCT (customer_id, @month_of(transaction_date))), ifnull(sum(amount), 0)
          FROM $2 WHERE customer_id IS NOT NULL
UNION ALL SELECT 'dw_user_analytics', count(DISTINCT customer_id), ifnull(sum(amount), 0)
          FROM $1 LEFT JOIN $2 USING (customer_id)
