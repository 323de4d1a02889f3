-- uses: subtotals
SELECT extract_date, source, customer, loaiduno, amount AS duno
FROM subtotals
WHERE source IN ('loan', 'overdraft', 'overdue', 'card')
