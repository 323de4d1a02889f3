-- uses: balance_rows
SELECT extract_date, raw_amount AS os_lc_amount, currency AS contract_ccy, local_amount::DECIMAL(38, 4) AS amount
FROM balance_rows
WHERE source = 'lc'
