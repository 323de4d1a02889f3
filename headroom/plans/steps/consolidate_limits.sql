-- uses: limit_summary
SELECT * RENAME (liability_number AS customer) FROM limit_summary
