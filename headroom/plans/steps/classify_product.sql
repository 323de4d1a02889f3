-- uses: classified_rows
SELECT extract_date, raw_reference AS limit_refference, reference, product_code, loaiduno
FROM classified_rows
WHERE source = 'loan'
