-- uses: limit_summary exposure_positions
WITH amounts AS (
    SELECT extract_date, customer, source, amount FROM exposure_positions
    UNION ALL
    SELECT extract_date, liability_number, 'limit', total_hm FROM limit_summary
)
SELECT extract_date, customer, bool_or(source = 'limit') AS has_limit,
    coalesce(sum(amount) FILTER (source = 'limit'), 0) AS granted,
    coalesce(sum(amount) FILTER (source = 'loan'), 0) AS loans,
    coalesce(sum(amount) FILTER (source = 'overdraft'), 0) AS overdrafts,
    coalesce(sum(amount) FILTER (source = 'overdue'), 0) AS overdue,
    coalesce(sum(amount) FILTER (source = 'card'), 0) AS cards,
    coalesce(sum(amount) FILTER (source = 'guarantee'), 0) AS guarantees,
    coalesce(sum(amount) FILTER (source = 'lc'), 0) AS lcs,
    coalesce(sum(amount) FILTER (source <> 'limit'), 0) AS exposure,
    exposure / nullif(granted, 0) AS utilisation
FROM amounts
WHERE customer NOT IN ('0', 'null')
GROUP BY extract_date, customer
