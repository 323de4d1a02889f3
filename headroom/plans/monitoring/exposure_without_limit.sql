-- uses: customer_exposure limit_rows limit_summary
WITH unlimited AS (
    SELECT e.extract_date, e.customer, exposure,
        (SELECT count(*) FROM limit_rows l WHERE l.extract_date = e.extract_date AND l.customer = e.customer)
            AS limit_rows,
        s.extract_date AS last_limit_date, total_hm AS last_granted
    FROM customer_exposure e
    ASOF LEFT JOIN limit_summary s ON liability_number = e.customer AND s.extract_date < e.extract_date
    WHERE NOT has_limit AND exposure > 0
)
SELECT *,
    CASE WHEN last_limit_date IS NOT NULL THEN 'lapsed' WHEN limit_rows > 0 THEN 'not_counted' ELSE 'no_rows' END
        AS reason
FROM unlimited
