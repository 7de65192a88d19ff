-- Typed customer records, each with the reason it is invalid, if it is.
SELECT file_name, line_no, delivered_at, line,
       @whole_number(id_text) AS customer_id, name, email, country, @instant(created_text) AS created_at,
       CASE WHEN list_sort(header) IS DISTINCT FROM ['country', 'created_at', 'customer_id', 'email', 'name']
                THEN 'bad_header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN id_text IS NULL OR created_text IS NULL THEN 'missing_value'
            WHEN customer_id IS NULL OR created_at IS NULL THEN 'bad_value'
       END AS reason
FROM (
    SELECT *,
           fields[list_position(header, 'customer_id')] AS id_text,
           fields[list_position(header, 'name')] AS name,
           fields[list_position(header, 'email')] AS email,
           fields[list_position(header, 'country')] AS country,
           fields[list_position(header, 'created_at')] AS created_text
    FROM @csv_lines(customer_extract)
)
