-- A version for every state of a customer that differs from the one before.
WITH states AS (
    SELECT customer_id, name, email, country, created_at AS valid_from, false AS delivered FROM @customers()
    UNION ALL
    SELECT customer_id, name, email, country, delivered_at, true FROM @customer_records() WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at ORDER BY file_name DESC, line_no DESC) = 1
), changes AS (
    FROM states
    QUALIFY [name, email, country] IS DISTINCT FROM
            lag([name, email, country]) OVER (PARTITION BY customer_id ORDER BY delivered, valid_from)
)
SELECT customer_id, (row_number() OVER own)::INT AS version, name, email, country, valid_from,
       lead(valid_from) OVER own AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY customer_id ORDER BY delivered, valid_from)
