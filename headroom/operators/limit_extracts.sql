SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n
FROM (SELECT DISTINCT extract_date FROM limit_statement)
