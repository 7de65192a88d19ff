FROM @customers() UNION ALL FROM @import_customers() ANTI JOIN src_customers USING (customer_id)
