-- The open sessions counted at every start and every midnight, and each day's highest count.
WITH spans AS (
    SELECT started_at, ended_at FROM @sessions() WHERE ended_at > started_at
), instants AS (
    SELECT started_at AS instant FROM spans
    UNION SELECT unnest(range(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) FROM spans
)
SELECT instant::DATE AS usage_date, count(*) AS peak_sessions, instant AS peak_at
FROM instants JOIN spans ON started_at <= instant AND instant < ended_at
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY usage_date ORDER BY peak_sessions DESC, instant) = 1
