-- What becomes of some records when they are appended to a stored table with the given key.
SELECT '$2' AS table_name,
       count(*) AS records,
       count(reason) AS invalid,
       count(valid_id) - count(DISTINCT valid_id) AS repeated,
       count(DISTINCT stored.$3) AS already_stored,
       count(DISTINCT valid_id) - already_stored AS appended,
       (SELECT count(*) FROM $2) + appended AS rows_after
FROM (SELECT reason, if(reason IS NULL, $3, NULL) AS valid_id FROM $1)
LEFT JOIN $2 AS stored ON valid_id = stored.$3
