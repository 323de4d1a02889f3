-- uses: statement_fields exposure_positions
WITH calendar AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n
    FROM (SELECT DISTINCT extract_date FROM statement_fields WHERE source IN ('loan', 'overdraft', 'overdue', 'card'))
),
balances AS (
    SELECT n, source, coalesce(contract, '') AS contract, coalesce(sum(amount), 0) AS balance
    FROM exposure_positions JOIN calendar USING (extract_date)
    WHERE source IN ('loan', 'overdraft', 'overdue', 'card')
    GROUP BY ALL
)
SELECT extract_date, source, coalesce(sum(a.balance), 0) AS opening,
    coalesce(sum(b.balance) FILTER (a.balance IS NULL), 0) AS opened,
    coalesce(sum(b.balance - a.balance) FILTER (b.balance > a.balance), 0) AS increased,
    coalesce(sum(a.balance - b.balance) FILTER (b.balance < a.balance), 0) AS decreased,
    coalesce(sum(a.balance) FILTER (b.balance IS NULL), 0) AS closed,
    coalesce(sum(b.balance), 0) AS closing
FROM (SELECT * REPLACE (n + 1 AS n) FROM balances) a
FULL JOIN balances b USING (n, source, contract)
JOIN calendar USING (n)
WHERE n > 1
GROUP BY ALL
