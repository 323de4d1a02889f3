-- uses: subtotals
SELECT extract_date, customer,
    sum(amount) FILTER (loaiduno = 'quayvong') AS duno_quayvong,
    sum(amount) FILTER (loaiduno = 'khongquayvong') AS duno_khongquayvong,
    sum(amount) FILTER (loaiduno = 'khac') AS duno_khac
FROM subtotals
WHERE source IN ('loan', 'overdraft', 'overdue', 'card') AND customer <> '0'
GROUP BY ALL
