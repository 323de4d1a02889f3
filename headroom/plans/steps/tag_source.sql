-- uses: load_typed_balances
SELECT extract_date, source, customer, cate, amount FROM load_typed_balances
