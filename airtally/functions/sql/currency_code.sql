-- A currency spelling as its standard code.
SELECT if(spelling IS NULL OR lower(spelling) IN ('ngn', 'naira', 'nigerian naira'), 'NGN', upper(spelling))
FROM (SELECT regexp_replace($1, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS spelling)
