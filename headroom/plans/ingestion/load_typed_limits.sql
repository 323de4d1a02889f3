-- uses: limit_rows
SELECT extract_date, limit_id, customer, parent_code, product_code, serial, kind, statement_date, expiry_date,
    flag, granted, remaining, is_active
FROM limit_rows
