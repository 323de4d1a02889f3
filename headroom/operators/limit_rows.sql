-- The typed limit rows.
-- uses: settings statement_rows
WITH ids AS (SELECT *, if(length(f[1]) = 21, f[1], NULL) AS id FROM statement_rows WHERE source = 'limit')
SELECT extract_date, f[1] AS limit_id, customer, is_real, statement_date, f[4] AS expiry_date, f[6] AS flag,
    amount AS granted, remaining,
    nullif(regexp_replace(trim(id[1:10], ' '), '^0+([0-9])', '\1'), '') AS holder,
    id[12:14] AS parent_code, id[15:18] AS product_code, id[20:21] AS serial,
    CASE
        WHEN id IS NULL THEN 'malformed'
        WHEN parent_code <> '000' THEN if(product_code = '0000', 'parent', 'sub')
        WHEN product_code IN ('0100', '4200') THEN 'card'
        WHEN list_contains((SELECT ignored_products FROM settings), product_code) THEN 'ignored'
        ELSE 'standalone'
    END AS kind,
    coalesce(f[5] = '' OR list_contains((SELECT excluded_change_dates FROM settings), f[5]), true)
        AS has_excluded_date,
    coalesce(amount > 0 AND f[4] >= replace(statement_date::VARCHAR, '-', ''), false) AS is_active
FROM ids
