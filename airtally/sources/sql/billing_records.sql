-- Typed billing records, each with the reason it is invalid, if it is.
SELECT file_name, line_no, delivered_at, line,
       @whole_number(id_text) AS transaction_id, @whole_number(customer_text) AS customer_id,
       @decimal_number(amount_text) AS amount, currency, @instant(date_text) AS transaction_date,
       CASE WHEN list_sort(header)
                IS DISTINCT FROM ['amount', 'currency', 'customer_id', 'transaction_date', 'transaction_id']
                THEN 'bad_header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN id_text IS NULL OR date_text IS NULL THEN 'missing_value'
            WHEN transaction_id IS NULL OR transaction_date IS NULL
                OR (customer_id IS NULL) <> (customer_text IS NULL)
                OR (amount IS NULL) <> (amount_text IS NULL) THEN 'bad_value'
       END AS reason
FROM (
    SELECT *,
           fields[list_position(header, 'transaction_id')] AS id_text,
           fields[list_position(header, 'customer_id')] AS customer_text,
           fields[list_position(header, 'amount')] AS amount_text,
           fields[list_position(header, 'currency')] AS currency,
           fields[list_position(header, 'transaction_date')] AS date_text
    FROM @csv_lines(billing_extract)
)
