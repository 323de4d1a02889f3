-- uses: statement_rows
SELECT extract_date, raw_amount AS amount_lcy, amount FROM statement_rows WHERE source = 'loan'
