-- Every session cut into the clock hours it overlaps.
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
    FROM @sessions() WHERE ended_at > started_at
), pieces AS (
    SELECT *,
           epoch_us(least(ended_at, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(started_at, hour_start))
               AS share
    FROM hours
)
SELECT hour_start, count(*) AS sessions, sum(share) / 1e6 AS busy_seconds,
       sum(ifnull(data_used_mb, 0)::DOUBLE * share / (epoch_us(ended_at) - epoch_us(started_at))) AS data_mb
FROM pieces GROUP BY hour_start
