-- uses: active_rows
SELECT * EXCLUDE (has_excluded_date) FROM active_rows
