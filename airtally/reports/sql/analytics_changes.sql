-- The customers whose labels differ between the builds before and after the extracts.
WITH builds AS (
    SELECT 'old' AS build, * FROM @user_analytics() UNION ALL SELECT 'new', * FROM @refresh_user_analytics()
), labelled AS (
    SELECT build, customer_id, total_revenue AS revenue, customer_segment AS segment,
           @churn_label(total_sessions, total_revenue) AS risk,
           total_data_used_mb > 10000 AND total_revenue < 500 AS mismatch
    FROM builds
)
SELECT customer_id, if(earlier.build IS NULL, 'added', 'relabelled') AS change,
       earlier.revenue AS old_revenue, later.revenue AS new_revenue,
       earlier.segment AS old_segment, later.segment AS new_segment,
       earlier.risk AS old_churn_risk, later.risk AS new_churn_risk,
       earlier.mismatch AS old_mismatch, later.mismatch AS new_mismatch
FROM (FROM labelled WHERE build = 'new') AS later LEFT JOIN (FROM labelled WHERE build = 'old') AS earlier USING (customer_id)
WHERE (earlier.segment, earlier.risk, earlier.mismatch) IS DISTINCT FROM (later.segment, later.risk, later.mismatch)
