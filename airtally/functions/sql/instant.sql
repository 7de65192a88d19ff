-- The UTC time that time text names, null if it is unreadable.
CASE WHEN NOT starts_with($1, '0000') AND regexp_full_match(
    $1,
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?'
)
THEN try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
     - coalesce(try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 SECOND)
END
