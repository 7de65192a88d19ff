SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM src_customers
