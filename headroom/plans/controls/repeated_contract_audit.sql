-- uses: statement_rows
SELECT extract_date, source, contract, count(*) AS row_count,
    count(DISTINCT [customer]) AS customer_count, count(DISTINCT [amount]) AS amount_count,
    CASE WHEN customer_count > 1 THEN 'shared' WHEN amount_count > 1 THEN 'conflicting' ELSE 'repeated' END
        AS finding,
    min(amount)::DECIMAL(38, 4) AS min_amount, max(amount)::DECIMAL(38, 4) AS max_amount
FROM statement_rows
WHERE contract IS NOT NULL
GROUP BY extract_date, source, contract
HAVING count(*) > 1
