-- uses: limit_rows
WITH faults AS (
    SELECT *,
        CASE
            WHEN kind IN ('malformed', 'sub', 'ignored') THEN kind
            WHEN kind = 'standalone' AND has_excluded_date THEN 'excluded_date_time'
            WHEN coalesce(granted, 0) <= 0 THEN 'no_amount'
            WHEN statement_date IS NULL OR expiry_date IS NULL THEN 'no_date'
            WHEN NOT is_active THEN 'expired'
            WHEN kind = 'card' AND bool_or(kind = 'parent' AND is_active) OVER (PARTITION BY extract_date, customer)
                THEN 'card_under_parent'
        END AS fault
    FROM limit_rows
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY extract_date, customer, parent_code, product_code, fault ORDER BY serial DESC, granted DESC
    ) AS place
    FROM faults
)
SELECT extract_date, coalesce(fault, if(place = 1, 'counted', 'superseded')) AS reason, count(*) AS row_count,
    coalesce(sum(granted), 0) AS granted
FROM ranked
GROUP BY ALL
