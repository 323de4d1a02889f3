-- uses: active_rows
SELECT * EXCLUDE (has_excluded_date) FROM active_rows WHERE kind = 'standalone' AND NOT has_excluded_date
