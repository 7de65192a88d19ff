CASE WHEN $1 > 5000000 THEN 'High Value' WHEN $1 > 1000000 THEN 'Mid Value' ELSE 'Low Value' END
