-- The profile of one column of one table; the third argument says whether it holds text.
SELECT '$1' AS table_name, '$2' AS column_name, count(*) AS row_count, count(*) - count($2) AS null_count,
       count(DISTINCT $2) AS distinct_count,
       (SELECT ifnull(max(holders), 0) FROM (SELECT count($2) AS holders FROM $1 GROUP BY $2)) AS top_value_rows,
       if($3, count(*) FILTER ($2::VARCHAR = ''), NULL) AS empty_count,
       if($3, max(length($2::VARCHAR)), NULL)::INT AS max_length
FROM $1
