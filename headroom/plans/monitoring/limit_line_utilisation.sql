-- uses: counted_limits exposure_positions
WITH drawings AS (
    SELECT *, lpad(split_part(reference, '.', 1), 7, '0') AS codes
    FROM exposure_positions
    WHERE regexp_full_match(reference, '[0-9]{1,7}(\.[0-9]+)?')
)
SELECT l.extract_date, l.customer, parent_code, product_code, granted, remaining,
    count(codes) AS position_count, coalesce(sum(amount), 0) AS drawn, drawn / granted AS utilisation,
    remaining + drawn - granted AS gap
FROM counted_limits l
LEFT JOIN drawings d ON d.extract_date = l.extract_date AND d.customer = l.customer AND codes[1:3] = parent_code
    AND (kind = 'parent' OR codes[4:7] = product_code)
WHERE kind <> 'card' AND l.customer NOT IN ('0', 'null')
GROUP BY l.extract_date, l.customer, parent_code, product_code, granted, remaining
