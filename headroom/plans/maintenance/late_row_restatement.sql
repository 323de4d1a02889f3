-- uses: statement_fields=both_editions exposure_report
WITH reports AS (
    SELECT extract_date, liability_number, total_hm, [total_hm_quayvong, total_hm_khong_quayvong] AS limits,
        [duno_khongquayvong, duno_quayvong, baolanh_khongquayvong, dbaolanh_quayvong, lc_khongquayvong, lc_quayvong]
            AS balances,
        coalesce(list_sum(balances), 0) AS balance
    FROM exposure_report
)
SELECT f.extract_date, f.liability_number, if(o.total_hm IS NULL, 'added', 'changed') AS change_type,
    o.total_hm AS first_total_hm, f.total_hm AS final_total_hm, o.balance AS first_balance, f.balance AS final_balance
FROM reports f
LEFT JOIN reports o
    ON o.extract_date = f.extract_date + 1000000 AND o.liability_number IS NOT DISTINCT FROM f.liability_number
WHERE f.extract_date IN (SELECT extract_date FROM limit_statement)
    AND (o.limits IS DISTINCT FROM f.limits OR o.balances IS DISTINCT FROM f.balances)
