-- uses: exposure_report
SELECT extract_date, count(*) AS row_count,
    coalesce(sum(COLUMNS(* EXCLUDE (extract_date, liability_number))), 0) AS "\0"
FROM exposure_report
GROUP BY extract_date
