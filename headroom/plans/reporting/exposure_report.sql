-- uses: limit_summary consolidated_debt guarantee_balances lc_balances
SELECT s.extract_date, liability_number, total_hm_quayvong, total_hm_khong_quayvong, total_hm,
    duno_khongquayvong, duno_quayvong, y.dubaolanh AS baolanh_khongquayvong, n.dubaolanh AS dbaolanh_quayvong,
    lc_khongquayvong, lc_quayvong
FROM limit_summary s
LEFT JOIN consolidated_debt d ON d.extract_date = s.extract_date AND d.customer = liability_number
LEFT JOIN guarantee_balances y
    ON y.extract_date = s.extract_date AND y.customer = liability_number AND y.loaiduno = 'khongquayvong'
LEFT JOIN guarantee_balances n
    ON n.extract_date = s.extract_date AND n.customer = liability_number AND n.loaiduno = 'quayvong'
LEFT JOIN lc_balances l ON l.extract_date = s.extract_date AND l.customer = liability_number
