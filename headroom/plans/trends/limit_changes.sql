-- uses: counted_limits limit_extracts
WITH lines AS (
    SELECT n, customer, parent_code, product_code, serial, granted, flag
    FROM counted_limits JOIN limit_extracts USING (extract_date)
    WHERE customer NOT IN ('0', 'null')
)
SELECT extract_date, customer, parent_code, product_code,
    CASE
        WHEN a.serial IS NULL THEN 'opened' WHEN b.serial IS NULL THEN 'closed'
        WHEN a.serial <> b.serial THEN 'renewed'
        WHEN a.granted < b.granted THEN 'raised' WHEN a.granted > b.granted THEN 'cut'
        WHEN a.flag IS DISTINCT FROM b.flag THEN 'reflagged'
    END AS change_type,
    a.serial AS old_serial, b.serial AS new_serial, a.granted AS old_granted, b.granted AS new_granted
FROM (SELECT * REPLACE (n + 1 AS n) FROM lines) a
FULL JOIN lines b USING (n, customer, parent_code, product_code)
JOIN limit_extracts USING (n)
WHERE n > 1 AND change_type IS NOT NULL
