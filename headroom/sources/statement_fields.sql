-- The rows of all seven statements, each with its required fields as a list.
SELECT 'limit' AS source, extract_date, received_at,
    [limit_id, liability_number, txn_date, expiry_date, date_time, reducing_limit, internal_amount, avail_amt] AS f
FROM limit_statement
UNION ALL
SELECT 'loan', extract_date, received_at, [txn_date, customer, co_code, limit_refference, ld_id, amount_lcy]
FROM loan_statement
UNION ALL
SELECT 'overdraft', extract_date, received_at, [mov_date, customer, co_code, so_taikhoan, working_balance]
FROM overdraft_statement
UNION ALL
SELECT 'overdue', extract_date, received_at, [txn_date, customer, co_code, limit_refference, ld_id, amount_lcy]
FROM overdue_statement
UNION ALL
SELECT 'card', extract_date, received_at, [txn_date, cif, branch_code_t24, visa_contract, current_bal]
FROM card_statement
UNION ALL
SELECT 'guarantee', extract_date, received_at,
    [txn_date, customer, giatri_con_lai_quydoi, currency, limit_reference]
FROM guarantee_statement
UNION ALL
SELECT 'lc', extract_date, received_at, [cif_id, os_lc_amount, contract_ccy, credit_line]
FROM lc_statement
