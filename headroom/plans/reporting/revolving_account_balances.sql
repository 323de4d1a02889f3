-- uses: subtotals
SELECT extract_date, source, customer, row_count, amount AS duno
FROM subtotals
WHERE source IN ('overdraft', 'overdue', 'card')
