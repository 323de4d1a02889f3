-- uses: statement_rows
SELECT extract_date, raw_key AS customer, r.customer AS customer_key FROM statement_rows r WHERE source = 'loan'
