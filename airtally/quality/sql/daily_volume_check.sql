-- Records per source and day against the median of the same weekday in the five weeks before.
WITH events AS (
    SELECT 'billing' AS source, transaction_date::DATE AS event_date, transaction_id AS id FROM @billing()
    UNION ALL SELECT 'sessions', started_at::DATE, session_id FROM @sessions() WHERE started_at IS NOT NULL
), calendar AS (
    SELECT source, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS event_date
    FROM (SELECT source, min(event_date) AS first_day, max(max(event_date)) OVER () AS last_day FROM events GROUP BY source)
), days AS (
    SELECT source, event_date, count(id) AS records
    FROM calendar LEFT JOIN events USING (source, event_date) GROUP BY ALL
)
SELECT *,
       median(records) OVER (
           PARTITION BY source, dayofweek(event_date) ORDER BY event_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
       ) AS usual_records,
       CASE WHEN abs(records - usual_records) > 4 * sqrt(greatest(records, usual_records)) THEN
           CASE WHEN records < usual_records / 2 THEN 'drop' WHEN records > usual_records * 2 THEN 'surge' END
       END AS finding
FROM days
