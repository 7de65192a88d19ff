CASE WHEN regexp_full_match($1, '-?[0-9]+(\.[0-9]+)?')
THEN try_cast(try_cast(regexp_extract($1, '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(38, 3)) AS DECIMAL(10, 2))
END
