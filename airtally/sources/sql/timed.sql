-- Sessions with their times read, their whole seconds and their length class.
SELECT *,
       @instant(start_time) AS started_at,
       @instant(end_time) AS ended_at,
       if(ended_at <= started_at, 0, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000) AS seconds,
       CASE WHEN seconds < 60 THEN 'short' WHEN seconds < 300 THEN 'medium' ELSE 'long' END AS session_type
FROM $1
