-- The Kaplan-Meier curve of customer lifetimes on 2026-01-01.
WITH lives AS (
    SELECT (max(occurred_at)::DATE - min(occurred_at)::DATE)::INT AS lifetime_days,
           DATE '2026-01-01' - max(occurred_at)::DATE > 90 AS gone
    FROM @activity() SEMI JOIN src_customers USING (customer_id)
    WHERE occurred_at < DATE '2026-01-01' GROUP BY customer_id
), steps AS (
    SELECT lifetime_days,
           (SELECT count(*) FROM lives AS other WHERE other.lifetime_days >= lives.lifetime_days) AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lives GROUP BY lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM steps
