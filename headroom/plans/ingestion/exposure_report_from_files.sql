-- uses: statement_fields=delivered_fields exposure_report
SELECT * FROM exposure_report
