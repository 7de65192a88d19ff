-- Sessions per hour of their start and customer country.
SELECT date_trunc('hour', started_at) AS hour_start,
       if(created_at IS NULL, 'Unknown', ifnull(country, 'Nigeria')) AS country,
       count(*) AS sessions, ifnull(sum(data_used_mb), 0) AS data_mb,
       count(*) FILTER (ended_at IS NULL OR ended_at <= started_at) AS failed_sessions
FROM @sessions() LEFT JOIN src_customers USING (customer_id) WHERE started_at IS NOT NULL GROUP BY 1, 2
