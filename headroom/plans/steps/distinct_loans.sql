-- uses: statement_rows
SELECT DISTINCT extract_date, customer, reference, amount,
    raw_date AS txn_date, raw_branch AS co_code, raw_contract AS ld_id
FROM statement_rows
WHERE source = 'loan'
