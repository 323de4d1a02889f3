-- uses: statement_rows
SELECT extract_date, f[1] AS limit_id, f[8] AS avail_amt, if(remaining < 0, 0, remaining) AS drawable
FROM statement_rows
WHERE source = 'limit'
