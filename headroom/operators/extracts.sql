-- The extracts of all seven statements, numbered from 1.
-- uses: statement_fields
SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n, count(*) OVER () AS latest
FROM (SELECT DISTINCT extract_date FROM statement_fields)
