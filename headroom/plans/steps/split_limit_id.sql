-- uses: limit_rows
SELECT extract_date, limit_id, holder, parent_code, product_code, serial FROM limit_rows
