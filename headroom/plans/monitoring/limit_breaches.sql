-- uses: exposure_report
WITH classes AS (
    SELECT extract_date, liability_number AS customer, 'quayvong' AS loaiduno, total_hm_quayvong AS granted,
        coalesce(duno_quayvong, 0) + coalesce(dbaolanh_quayvong, 0) + coalesce(lc_quayvong, 0) AS used
    FROM exposure_report
    UNION ALL
    SELECT extract_date, liability_number, 'khongquayvong', total_hm_khong_quayvong,
        coalesce(duno_khongquayvong, 0) + coalesce(baolanh_khongquayvong, 0) + coalesce(lc_khongquayvong, 0)
    FROM exposure_report
)
SELECT *, used - granted AS excess FROM classes WHERE used > granted AND customer NOT IN ('0', 'null')
