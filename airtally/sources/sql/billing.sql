SELECT * REPLACE (timezone('UTC', transaction_date) AS transaction_date) FROM src_billing_transactions
