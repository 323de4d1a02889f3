-- uses: customer_exposure extracts
WITH idle AS (
    SELECT *, n - row_number() OVER (PARTITION BY customer ORDER BY n) AS run
    FROM customer_exposure JOIN extracts USING (extract_date)
    WHERE granted > 0 AND exposure <= 0
)
SELECT customer, min(extract_date) AS idle_since, count(*)::INTEGER AS idle_extracts, arg_max(granted, n) AS granted,
    (SELECT max(extract_date) FROM customer_exposure e WHERE e.customer = idle.customer AND exposure > 0) AS last_used
FROM idle
GROUP BY customer, run
HAVING count(*) >= 3 AND bool_or(n = latest)
