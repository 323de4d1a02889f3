-- uses: statement_rows
SELECT extract_date, customer, sum(amount) AS owed
FROM statement_rows
WHERE source = 'overdue' AND is_real
GROUP BY ALL
HAVING sum(amount) > 0
