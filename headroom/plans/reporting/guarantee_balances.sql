-- uses: subtotals
SELECT extract_date, customer, loaiduno, row_count, amount AS dubaolanh
FROM subtotals
WHERE source = 'guarantee'
