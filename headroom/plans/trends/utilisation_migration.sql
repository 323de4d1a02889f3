-- uses: customer_exposure extracts
WITH bands AS (
    SELECT n, customer,
        CASE
            WHEN granted = 0 THEN 'no_limit' WHEN exposure <= 0 THEN 'unused'
            WHEN exposure * 2 <= granted THEN 'low' WHEN exposure <= granted THEN 'high' ELSE 'over'
        END AS band
    FROM customer_exposure JOIN extracts USING (extract_date)
),
moves AS (
    SELECT extract_date, coalesce(a.band, 'absent') AS from_band, coalesce(b.band, 'absent') AS to_band,
        count(*) AS customer_count
    FROM (SELECT * REPLACE (n + 1 AS n) FROM bands) a
    FULL JOIN bands b USING (n, customer)
    JOIN extracts USING (n)
    WHERE n > 1
    GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY extract_date, from_band) AS share FROM moves
