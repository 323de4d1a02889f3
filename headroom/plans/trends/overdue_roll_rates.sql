-- uses: overdue_customers
WITH calendar AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n, count(*) OVER () AS latest
    FROM (SELECT DISTINCT extract_date FROM overdue_statement)
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY customer ORDER BY n) AS run
    FROM overdue_customers JOIN calendar USING (extract_date)
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY customer, run ORDER BY n)::INTEGER AS age,
        n < max(n) OVER (PARTITION BY customer, run) AS rolls
    FROM runs
)
SELECT extract_date, age, count(*) AS customer_count, sum(owed) AS amount, count(*) FILTER (rolls) AS rolled,
    count(*) FILTER (NOT rolls) AS cured, rolled / customer_count AS roll_rate
FROM aged
WHERE n < latest
GROUP BY extract_date, age
