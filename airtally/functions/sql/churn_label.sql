if($1 < 5 AND $2 < 1000, 'High Risk', 'Active')
