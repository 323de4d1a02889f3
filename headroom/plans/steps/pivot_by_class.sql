-- uses: consolidated_debt guarantee_balances lc_balances
WITH guarantees AS (
    SELECT extract_date, customer,
        sum(dubaolanh) FILTER (loaiduno = 'khongquayvong') AS baolanh_khongquayvong,
        sum(dubaolanh) FILTER (loaiduno = 'quayvong') AS dbaolanh_quayvong
    FROM guarantee_balances
    WHERE customer IS NOT NULL
    GROUP BY ALL
)
SELECT extract_date, customer, duno_khongquayvong, duno_quayvong, baolanh_khongquayvong, dbaolanh_quayvong,
    lc_khongquayvong, lc_quayvong
FROM consolidated_debt
FULL JOIN guarantees USING (extract_date, customer)
FULL JOIN lc_balances USING (extract_date, customer)
