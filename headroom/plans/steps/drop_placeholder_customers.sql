-- uses: exposure_positions
SELECT extract_date, source, customer, amount
FROM exposure_positions
WHERE customer <> CASE source WHEN 'guarantee' THEN '' WHEN 'lc' THEN 'null' ELSE '0' END
