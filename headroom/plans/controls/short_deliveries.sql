-- uses: statement_rows
WITH sizes AS (
    SELECT extract_date, source, branch, count(*) AS sent, count(*) FILTER (NOT is_late) AS on_time
    FROM statement_rows
    WHERE source IN ('loan', 'overdraft', 'overdue', 'card')
    GROUP BY ALL
),
calendar AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM sizes)
)
SELECT next_date AS extract_date, a.source, a.branch, a.sent AS previous_rows,
    coalesce(b.on_time, 0) AS on_time_rows, coalesce(b.sent, 0) AS row_count,
    CASE WHEN b.sent IS NULL THEN 'missing' WHEN b.sent * 2 < a.sent THEN 'short' ELSE 'late' END AS status
FROM sizes a
JOIN calendar USING (extract_date)
LEFT JOIN sizes b ON b.extract_date = next_date AND b.source = a.source AND b.branch = a.branch
WHERE next_date IS NOT NULL AND a.branch IS NOT NULL AND a.sent >= 5 AND on_time_rows * 2 < a.sent
