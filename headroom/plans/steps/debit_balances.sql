-- uses: exposure_positions
SELECT extract_date, source, customer, contract, amount::DECIMAL(24, 4) AS amount
FROM exposure_positions
WHERE source IN ('overdraft', 'card')
