-- Time online per customer: the stretches during which at least one session is open.
WITH spans AS (
    SELECT customer_id, epoch_us(started_at) AS begins, epoch_us(ended_at) AS ends
    FROM @sessions() WHERE customer_id IS NOT NULL AND ended_at > started_at
), levels AS (
    SELECT customer_id, instant, sum(sum(step)) OVER (PARTITION BY customer_id ORDER BY instant) AS level
    FROM (SELECT customer_id, unnest([begins, ends]) AS instant, unnest([1, -1]) AS step FROM spans)
    GROUP BY customer_id, instant
), stretches AS (
    SELECT customer_id, closes - min(instant) AS length
    FROM (
        SELECT *, min(instant) FILTER (level = 0) OVER (PARTITION BY customer_id ORDER BY instant DESC) AS closes
        FROM levels
    )
    GROUP BY customer_id, closes
)
SELECT *
FROM (SELECT customer_id, count(*) AS sessions, sum(ends - begins) / 1e6 AS session_seconds FROM spans GROUP BY ALL)
JOIN (
    SELECT customer_id, count(*) AS stretches, sum(length) / 1e6 AS online_seconds,
           max(length) / 1e6 AS longest_stretch_seconds
    FROM stretches GROUP BY ALL
) USING (customer_id)
