-- uses: classified_rows
SELECT extract_date, source, customer, branch, contract, reference, loaiduno,
    if(source IN ('overdraft', 'card'), -amount, local_amount)::DECIMAL(38, 4) AS amount
FROM classified_rows r
WHERE source NOT IN ('overdraft', 'card') OR r.amount < 0
QUALIFY source <> 'loan' OR row_number() OVER (
    PARTITION BY extract_date, source, customer, reference, r.amount, raw_date, raw_branch, raw_contract
) = 1
