-- uses: limit_totals_by_kind
SELECT extract_date, customer AS liability_number,
    a AS total_hm_quayvong, b AS total_hm_khong_quayvong, a + b AS total_hm,
    c AS total_hm_quayvong_conlai, d AS total_hm_khongquayvong_conlai, c + d AS total_hm_conlai
FROM (
    SELECT extract_date, customer,
        coalesce(sum(total_hm_quayvong), 0) AS a, coalesce(sum(total_hm_khong_quayvong), 0) AS b,
        coalesce(sum(total_hm_quayvong_conlai), 0) AS c, coalesce(sum(total_hm_khongquayvong_conlai), 0) AS d
    FROM limit_totals_by_kind
    GROUP BY ALL
)
