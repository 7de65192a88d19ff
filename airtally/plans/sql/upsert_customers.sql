-- Stored customers overlaid with each id's last valid record.
WITH stored AS @customers(), delivered AS (
    SELECT customer_id, name, email, country, created_at FROM @customer_records() WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
), changed AS (
    FROM delivered EXCEPT FROM stored
)
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (customer_id)
