-- uses: limit_rows counted_limits
WITH subs AS (
    SELECT * FROM limit_rows
    WHERE kind = 'sub' AND is_active AND is_real
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, customer, parent_code, product_code ORDER BY serial DESC, granted DESC
    ) = 1
)
SELECT extract_date, customer, parent_code, count(*) AS sub_count, sum(s.granted) AS sub_granted,
    p.granted AS parent_granted,
    CASE WHEN p.granted IS NULL THEN 'orphan' WHEN sub_granted > p.granted THEN 'over_allocated' ELSE 'covered' END
        AS status
FROM subs s
LEFT JOIN counted_limits p USING (extract_date, customer, parent_code)
GROUP BY extract_date, customer, parent_code, p.granted
