-- uses: statement_rows
SELECT extract_date, source,
    CASE source
        WHEN 'loan' THEN 'vay' WHEN 'card' THEN 'visa' WHEN 'guarantee' THEN 'baolanh' WHEN 'lc' THEN 'lc'
        ELSE 'thauchi'
    END AS cate,
    customer, branch, contract, statement_date, reference, currency, amount
FROM statement_rows
WHERE source <> 'limit'
