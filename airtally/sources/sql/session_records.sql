-- Typed session records, each with the reason it is invalid, if it is.
SELECT file_name, line_no, delivered_at, line,
       @whole_number(id_text) AS session_id, @whole_number(customer_text) AS customer_id,
       @decimal_number(data_text) AS data_used_mb, start_time, end_time,
       CASE WHEN list_sort(header)
                IS DISTINCT FROM ['customer_id', 'data_used_mb', 'end_time', 'session_id', 'start_time']
                THEN 'bad_header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN id_text IS NULL THEN 'missing_value'
            WHEN session_id IS NULL
                OR (customer_id IS NULL) <> (customer_text IS NULL)
                OR (data_used_mb IS NULL) <> (data_text IS NULL) THEN 'bad_value'
       END AS reason
FROM (
    SELECT *,
           fields[list_position(header, 'session_id')] AS id_text,
           fields[list_position(header, 'customer_id')] AS customer_text,
           fields[list_position(header, 'data_used_mb')] AS data_text,
           fields[list_position(header, 'start_time')] AS start_time,
           fields[list_position(header, 'end_time')] AS end_time
    FROM @csv_lines(session_extract)
)
