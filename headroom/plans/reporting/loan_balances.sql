-- uses: subtotals
SELECT extract_date, customer, loaiduno, row_count AS loan_count, amount AS duno
FROM subtotals
WHERE source = 'loan'
