-- Each transaction's most recent valid record, with 0 for a missing amount.
SELECT transaction_id, customer_id, ifnull(amount, 0) AS amount, transaction_date
FROM @billing_records()
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY transaction_date DESC, file_name DESC, line_no DESC
) = 1
