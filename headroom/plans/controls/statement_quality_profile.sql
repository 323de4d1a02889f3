-- uses: statement_rows
SELECT source AS statement_kind, extract_date, count(*) AS row_count,
    count(*) - count(DISTINCT f) AS repeated_rows,
    count(*) FILTER (customer IS NULL) AS missing_keys,
    count(*) FILTER (customer IN ('0', 'null')) AS placeholder_keys,
    count(*) FILTER (amount IS NULL OR source = 'limit' AND remaining IS NULL) AS unreadable_amounts,
    count(*) FILTER (statement_date IS NULL AND source <> 'lc') AS unreadable_dates,
    count(*) FILTER (statement_date <> extract_date) AS stale_dates,
    count(*) FILTER (is_late) AS late_rows
FROM statement_rows
GROUP BY ALL
