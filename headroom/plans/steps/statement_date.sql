-- uses: statement_rows
SELECT extract_date, raw_date AS txn_date, replace(statement_date::VARCHAR, '-', '') AS statement_date
FROM statement_rows
WHERE source = 'limit'
