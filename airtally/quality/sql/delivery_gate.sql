-- Every delivered file's counts and verdict.
WITH records AS (
    SELECT 'customers' AS source, file_name, line_no, reason FROM @customer_records()
    UNION ALL SELECT 'billing', file_name, line_no, reason FROM @billing_records()
    UNION ALL SELECT 'sessions', file_name, line_no, reason FROM @session_records()
), lines AS (
    SELECT 'customers' AS source, ['customer_id', 'name', 'email', 'country', 'created_at'] AS declared, *
    FROM customer_extract
    UNION ALL SELECT 'billing', ['transaction_id', 'customer_id', 'amount', 'currency', 'transaction_date'], *
    FROM billing_extract
    UNION ALL SELECT 'sessions', ['session_id', 'customer_id', 'data_used_mb', 'start_time', 'end_time'], *
    FROM session_extract
), delivered AS (
    SELECT source, file_name, bool_or(
        line_no = 1 AND list_sort(declared) = list_sort([regexp_replace(field, '^"(.*)"$', '\1') FOR field IN split(line, ',')])
    ) AS has_header
    FROM lines GROUP BY ALL
), judged AS (
    SELECT source, file_name, count(line_no) AS records, count(line_no) - count(reason) AS valid_records,
           count(reason) AS rejected_records, min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
           arg_min(reason, line_no) FILTER (reason IS NOT NULL) AS first_reason,
           CASE WHEN NOT has_header OR (count(line_no) > 0 AND count(line_no) = count(reason)) THEN 'unusable'
                WHEN count(reason) > 0 THEN 'partial' ELSE 'clean' END AS verdict
    FROM delivered LEFT JOIN records USING (source, file_name) GROUP BY source, file_name, has_header
)
SELECT *, (SELECT bool_or(verdict = 'unusable') OR count(DISTINCT source) < 3 FROM judged) AS run_refused FROM judged
