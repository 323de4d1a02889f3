-- uses: exposure_positions overdue_customers
WITH calendar AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n
    FROM (SELECT DISTINCT extract_date FROM statement_fields WHERE source IN ('loan', 'overdraft', 'overdue', 'card'))
),
debts AS (
    SELECT n, customer, greatest(sum(amount), 0) AS owed
    FROM exposure_positions JOIN calendar USING (extract_date)
    WHERE source IN ('loan', 'overdraft', 'overdue', 'card') AND customer NOT IN ('0', 'null')
    GROUP BY ALL
),
runs AS (
    SELECT n, customer, n - row_number() OVER (PARTITION BY customer ORDER BY n) AS run
    FROM overdue_customers JOIN calendar USING (extract_date)
),
graded AS (
    SELECT extract_date, customer, coalesce(owed, 0) AS debt, coalesce(months, 0)::INTEGER AS age,
        CASE WHEN age = 0 THEN 1 WHEN age <= 3 THEN 2 WHEN age <= 6 THEN 3 WHEN age <= 12 THEN 4 ELSE 5 END
            AS debt_group,
        round(debt * [0, 0.05, 0.20, 0.50, 1][debt_group], 4) AS provision
    FROM (SELECT n, customer FROM debts UNION SELECT n + 1, customer FROM debts)
    JOIN calendar USING (n)
    LEFT JOIN debts USING (n, customer)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY customer, run ORDER BY n) AS months FROM runs)
        USING (n, customer)
)
SELECT *, provision - coalesce(lag(provision) OVER (PARTITION BY customer ORDER BY extract_date), 0) AS charge
FROM graded
