-- uses: exposure_positions
WITH loans AS (
    SELECT *, min(extract_date) OVER (PARTITION BY contract) AS vintage
    FROM exposure_positions
    WHERE source = 'loan' AND contract IS NOT NULL
),
cohorts AS (
    SELECT vintage, extract_date, count(DISTINCT contract) AS open_contracts, coalesce(sum(amount), 0) AS balance
    FROM (SELECT DISTINCT vintage FROM loans)
    JOIN (SELECT DISTINCT extract_date FROM loan_statement) ON extract_date >= vintage
    LEFT JOIN loans USING (vintage, extract_date)
    GROUP BY ALL
)
SELECT vintage, extract_date, (row_number() OVER in_time - 1)::INTEGER AS age, open_contracts, balance,
    balance / nullif(first(balance) OVER in_time, 0) AS balance_share
FROM cohorts
WINDOW in_time AS (PARTITION BY vintage ORDER BY extract_date)
