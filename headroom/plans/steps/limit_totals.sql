-- uses: limit_summary
SELECT extract_date, liability_number AS customer, total_hm, total_hm_conlai FROM limit_summary
