-- uses: limit_rows
SELECT extract_date, customer, parent_code, product_code, kind, serial, flag, expiry_date,
    granted::DECIMAL(38, 4) AS granted, remaining::DECIMAL(38, 4) AS remaining, has_excluded_date
FROM limit_rows
WHERE is_active
