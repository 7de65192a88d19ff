-- Gaps between neighbouring transaction ids.
WITH neighbours AS (
    SELECT transaction_id::HUGEINT AS lower_id, lead(transaction_id) OVER ids AS higher_id,
           transaction_date AS date_before, lead(transaction_date) OVER ids AS date_after
    FROM @billing() WINDOW ids AS (ORDER BY transaction_id)
)
SELECT (lower_id + 1)::BIGINT AS gap_start, higher_id - 1 AS gap_end,
       (higher_id - lower_id - 1)::DECIMAL(20, 0) AS missing_ids, date_before, date_after
FROM neighbours WHERE higher_id - lower_id > 1
