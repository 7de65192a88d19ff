-- Customers with title-case names, lower-case emails and a default country.
SELECT customer_id,
       if(name = '', '', array_to_string([
           upper(word[1]) || word[2:]
           FOR word IN regexp_extract_all(lower(name), '(?s)[^\t-\r\x{85}\pZ\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+|.')
       ], '')) AS name,
       lower(email) AS email,
       ifnull(country, 'Nigeria') AS country,
       created_at
FROM @customers()
