-- Each transaction's first valid record in file order, with a standard currency code.
SELECT transaction_id, customer_id, amount, @currency_code(record.currency) AS currency, transaction_date
FROM @billing_records() AS record
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
