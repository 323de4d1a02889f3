-- uses: limit_summary limit_extracts
WITH runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY liability_number, total_hm_quayvong, total_hm_khong_quayvong ORDER BY n
    ) AS run
    FROM limit_summary JOIN limit_extracts USING (extract_date)
    WHERE liability_number NOT IN ('0', 'null')
),
versions AS (
    SELECT liability_number AS customer, total_hm_quayvong, total_hm_khong_quayvong, run,
        min(extract_date) AS valid_from, max(n) + 1 AS n
    FROM runs
    GROUP BY ALL
)
SELECT customer, valid_from, extract_date AS valid_to, extract_date IS NULL AS is_current,
    total_hm_quayvong, total_hm_khong_quayvong
FROM versions LEFT JOIN limit_extracts USING (n)
