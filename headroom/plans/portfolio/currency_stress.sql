-- uses: customer_exposure balance_rows
WITH abroad AS (
    SELECT extract_date, customer, sum(local_amount) AS foreign_amount
    FROM balance_rows
    WHERE currency IN ('USD', 'EUR')
    GROUP BY ALL
),
scenarios AS (
    SELECT *, unnest([-10, 0, 5, 10, 20, 30]) AS shock_percent
    FROM customer_exposure LEFT JOIN abroad USING (extract_date, customer)
    WHERE granted > 0
),
shocked AS (
    SELECT *, round(exposure + coalesce(foreign_amount, 0) * shock_percent * 0.01, 4) AS stressed FROM scenarios
)
SELECT extract_date, shock_percent, sum(stressed) AS stressed_exposure,
    count(*) FILTER (stressed > granted) AS breaches,
    count(*) FILTER (stressed > granted AND exposure <= granted) AS new_breaches,
    sum(greatest(stressed - granted, 0)) AS excess
FROM shocked
GROUP BY ALL
