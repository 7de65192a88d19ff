FROM @billing() UNION ALL FROM @import_billing() ANTI JOIN src_billing_transactions USING (transaction_id)
