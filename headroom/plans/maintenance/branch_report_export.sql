-- uses: exposure_report exposure_positions
WITH homes AS (
    SELECT extract_date, customer AS liability_number, branch AS home
    FROM exposure_positions
    WHERE branch IS NOT NULL AND amount > 0
    GROUP BY extract_date, customer, branch
    QUALIFY row_number() OVER (PARTITION BY extract_date, customer ORDER BY sum(amount) DESC, branch) = 1
)
SELECT extract_date, liability_number, coalesce(home, 'unassigned') AS branch,
    row_number() OVER (
        PARTITION BY extract_date, branch ORDER BY length(liability_number) NULLS LAST, liability_number
    ) AS line_no,
    r.* EXCLUDE (extract_date, liability_number)
FROM exposure_report r LEFT JOIN homes USING (extract_date, liability_number)
