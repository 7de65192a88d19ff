-- The ids with several valid records, given the records, their key and their four other columns.
SELECT '$1' AS source, $2 AS record_id, count(*) AS records, count(DISTINCT file_name) AS files,
       count(DISTINCT ($3, $4, $5, $6)) AS versions,
       first(($3, $4, $5, $6) ORDER BY file_name, line_no)
           IS DISTINCT FROM last(($3, $4, $5, $6) ORDER BY file_name, line_no) AS last_differs
FROM $1 WHERE reason IS NULL GROUP BY $2 HAVING count(*) >= 2
