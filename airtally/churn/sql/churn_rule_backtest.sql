-- The churn rule at 2025-10-01 against what happened in the next 90 days.
WITH history AS (
    SELECT DATE '2025-10-01' - created_at::DATE AS age,
           count(*) FILTER (kind = 'session' AND occurred_at < DATE '2025-10-01') AS sessions,
           ifnull(sum(amount) FILTER (occurred_at < DATE '2025-10-01'), 0) AS revenue,
           count(*) FILTER (occurred_at >= DATE '2025-10-01' AND occurred_at < DATE '2025-10-01' + 90) = 0 AS churned
    FROM @customers() LEFT JOIN @activity() USING (customer_id)
    WHERE created_at < DATE '2025-10-01'
    GROUP BY customer_id, created_at
), outcomes AS (
    SELECT 'simple' AS rule_name, sessions < 5 AND revenue < 1000 AS flagged, churned FROM history
    UNION ALL SELECT 'grace', sessions < 5 AND revenue < 1000 AND age > 30, churned FROM history
)
SELECT rule_name,
       count(*) FILTER (flagged AND churned) AS true_positives,
       count(*) FILTER (flagged AND NOT churned) AS false_positives,
       count(*) FILTER (NOT flagged AND churned) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT churned) AS true_negatives,
       avg(churned::INT) FILTER (flagged) AS precision_rate,
       avg(flagged::INT) FILTER (churned) AS recall_rate
FROM (VALUES ('simple'), ('grace')) AS rules(rule_name) LEFT JOIN outcomes USING (rule_name) GROUP BY ALL
