-- uses: statement_rows
SELECT contract, customer, reference, amount::DECIMAL(38, 4) AS amount, received_at,
    min(extract_date) OVER (PARTITION BY contract) AS first_seen, extract_date AS last_seen,
    extract_date = (SELECT max(extract_date) FROM loan_statement) AS is_open
FROM statement_rows
WHERE source = 'loan' AND contract IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract
    ORDER BY extract_date DESC, received_at DESC, amount DESC NULLS LAST, customer NULLS LAST, reference NULLS LAST
) = 1
