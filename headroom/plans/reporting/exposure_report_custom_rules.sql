-- uses: settings=revised_settings exposure_report
SELECT * FROM exposure_report
