-- uses: exposure_positions limit_summary
WITH fates AS (
    SELECT p.extract_date, source, amount,
        CASE
            WHEN customer IS NULL
                OR customer = '0' AND source NOT IN ('guarantee', 'lc')
                OR customer = 'null' AND source = 'lc' THEN 'dropped_key'
            WHEN total_hm IS NULL THEN 'no_limit'
            WHEN loaiduno = 'khac' THEN 'unclassified'
            WHEN bool_or(amount IS NULL) OVER (PARTITION BY p.extract_date, source, customer, loaiduno) THEN 'erased'
            ELSE 'reported'
        END AS fate
    FROM exposure_positions p
    LEFT JOIN limit_summary s ON s.extract_date = p.extract_date AND liability_number = customer
)
SELECT extract_date, source, coalesce(sum(amount), 0) AS total,
    coalesce(sum(amount) FILTER (fate = 'dropped_key'), 0) AS dropped_key,
    coalesce(sum(amount) FILTER (fate = 'no_limit'), 0) AS no_limit,
    coalesce(sum(amount) FILTER (fate = 'unclassified'), 0) AS unclassified,
    coalesce(sum(amount) FILTER (fate = 'erased'), 0) AS erased,
    coalesce(sum(amount) FILTER (fate = 'reported'), 0) AS reported
FROM fates
GROUP BY ALL
