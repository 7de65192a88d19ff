trim(regexp_replace(lower($1), '[\t-\r\x{85}\pZ]+', ' ', 'g'))
