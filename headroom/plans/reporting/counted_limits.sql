-- uses: limit_rows
SELECT extract_date, customer, parent_code, product_code, kind, serial, flag, expiry_date,
    granted::DECIMAL(38, 4) AS granted, remaining::DECIMAL(38, 4) AS remaining
FROM limit_rows l
WHERE is_active AND (
    kind = 'parent'
    OR kind = 'standalone' AND NOT has_excluded_date
    OR kind = 'card' AND NOT EXISTS (
        SELECT 1 FROM limit_rows p
        WHERE p.extract_date = l.extract_date AND p.customer IS NOT DISTINCT FROM l.customer
            AND p.kind = 'parent' AND p.is_active
    )
)
QUALIFY row_number() OVER (
    PARTITION BY extract_date, customer, parent_code, product_code
    ORDER BY serial DESC, granted DESC, remaining DESC NULLS LAST, flag NULLS LAST, expiry_date DESC
) = 1
