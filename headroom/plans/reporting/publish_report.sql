-- uses: statement_fields=published_fields exposure_report
SELECT extract_date, liability_number, 'extract_date=' || extract_date AS folder,
    if(extract_date < (SELECT max(extract_date) FROM arrived_fields), 'final', 'provisional') AS edition,
    * EXCLUDE (extract_date, liability_number)
FROM exposure_report
