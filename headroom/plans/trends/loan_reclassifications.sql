-- uses: exposure_positions
WITH calendar AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous
    FROM (SELECT DISTINCT extract_date FROM loan_statement)
),
contracts AS (
    SELECT extract_date, contract, if(count(DISTINCT loaiduno) = 1, any_value(loaiduno), 'mixed') AS only_class,
        min(customer) AS customer, coalesce(sum(amount), 0) AS amount
    FROM exposure_positions
    WHERE source = 'loan'
    GROUP BY extract_date, contract
)
SELECT b.extract_date, b.contract, a.only_class AS old_class, b.only_class AS new_class,
    a.customer AS old_customer, b.customer AS new_customer, b.amount
FROM contracts b
JOIN calendar USING (extract_date)
JOIN contracts a ON a.extract_date = previous AND a.contract = b.contract
WHERE a.only_class <> b.only_class OR a.customer IS DISTINCT FROM b.customer
