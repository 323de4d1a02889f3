-- uses: subtotals
SELECT extract_date, customer, sum(row_count)::BIGINT AS row_count,
    sum(amount) FILTER (loaiduno = 'quayvong') AS lc_quayvong,
    sum(amount) FILTER (loaiduno = 'khongquayvong') AS lc_khongquayvong
FROM subtotals
WHERE source = 'lc' AND customer <> 'null'
GROUP BY ALL
