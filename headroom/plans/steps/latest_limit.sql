-- uses: active_limits standalone_limits
SELECT * FROM (FROM active_limits WHERE kind IN ('parent', 'card') UNION ALL FROM standalone_limits)
QUALIFY row_number() OVER (
    PARTITION BY extract_date, customer, parent_code, product_code
    ORDER BY serial DESC, granted DESC, remaining DESC NULLS LAST, flag NULLS LAST, expiry_date DESC
) = 1
