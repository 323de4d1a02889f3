-- uses: limit_rows exposure_positions
WITH drawings AS (
    SELECT *, lpad(split_part(reference, '.', 1), 7, '0') AS codes,
        rpad(split_part(reference, '.', 2), 2, '0') AS serial
    FROM exposure_positions
    WHERE source IN ('loan', 'guarantee', 'lc') AND customer NOT IN ('0', 'null')
),
lines AS (SELECT [extract_date::VARCHAR, customer, parent_code || product_code] AS line, * FROM limit_rows),
checked AS (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(coalesce(reference, ''), '[0-9]{1,7}\.[0-9]{1,2}') THEN 'unusable'
            WHEN EXISTS (FROM lines l WHERE l.line = d.line AND is_active AND l.serial = d.serial) THEN NULL
            WHEN EXISTS (FROM lines l WHERE l.line = d.line AND is_active) THEN 'other_serial_active'
            WHEN EXISTS (FROM lines l WHERE l.line = d.line) THEN 'lapsed'
            ELSE 'unknown'
        END AS status
    FROM (SELECT [extract_date::VARCHAR, customer, codes] AS line, * FROM drawings) d
)
SELECT extract_date, customer, source, status, count(*) AS position_count, coalesce(sum(amount), 0) AS amount
FROM checked
WHERE status IS NOT NULL
GROUP BY ALL
