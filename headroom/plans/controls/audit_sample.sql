-- uses: exposure_positions
WITH items AS (
    SELECT extract_date, customer, contract, sum(amount) AS amount
    FROM exposure_positions
    WHERE source = 'loan' AND amount > 0
    GROUP BY ALL
),
laid_out AS (
    SELECT *,
        sum(amount) OVER (PARTITION BY extract_date ORDER BY customer NULLS LAST, contract NULLS LAST)
            AS running_total,
        sum(amount) OVER (PARTITION BY extract_date) AS total
    FROM items
)
SELECT extract_date, customer, contract, amount, running_total, count(*)::INTEGER AS hits
FROM laid_out
JOIN generate_series(1, 200) AS points(k)
    ON total * (2 * k - 1) > (running_total - amount) * 400 AND total * (2 * k - 1) <= running_total * 400
GROUP BY ALL
