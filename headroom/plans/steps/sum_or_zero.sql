-- uses: exposure_positions
SELECT extract_date, source, customer, coalesce(sum(amount), 0) AS amount FROM exposure_positions GROUP BY ALL
