-- Per transaction, the latest among the stored row and the valid delivered records.
WITH candidates AS (
    SELECT *, NULL AS file_name, NULL AS line_no FROM @billing()
    UNION ALL
    SELECT transaction_id, customer_id, amount, @currency_code(currency), transaction_date, file_name, line_no
    FROM @billing_records() WHERE reason IS NULL
)
SELECT * EXCLUDE (file_name, line_no),
       CASE WHEN file_name IS NULL THEN 'kept'
            WHEN transaction_id IN (SELECT transaction_id FROM src_billing_transactions) THEN 'replaced'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY transaction_date DESC, file_name DESC NULLS LAST, line_no DESC
) = 1
