-- Each customer's first valid record in file order.
SELECT customer_id, name, email, country, created_at
FROM @customer_records()
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, line_no) = 1
