SELECT extract_date, txn_date, customer, co_code, limit_refference, ld_id, amount_lcy FROM loan_statement
