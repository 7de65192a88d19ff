-- Each record line of an extract once, with its five fields and its file's header; null where malformed.
WITH split AS (
    SELECT DISTINCT file_name, line_no, timezone('UTC', delivered_at) AS delivered_at, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){5}') THEN [
               if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
           ] END AS contents
    FROM $1
)
SELECT body.* EXCLUDE (contents), head.contents AS header,
       [if(content IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                       '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, content)
        FOR content IN body.contents] AS fields
FROM split AS body LEFT JOIN (FROM split WHERE line_no = 1) AS head USING (file_name)
WHERE body.line_no <> 1
