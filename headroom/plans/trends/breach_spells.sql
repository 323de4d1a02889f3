-- uses: customer_exposure extracts
WITH breaches AS (
    SELECT *, exposure - granted AS excess, n - row_number() OVER (PARTITION BY customer ORDER BY n) AS run
    FROM customer_exposure JOIN extracts USING (extract_date)
    WHERE granted > 0 AND exposure > granted
)
SELECT customer, min(extract_date) AS first_date, max(extract_date) AS last_date,
    count(*)::INTEGER AS extract_count, max(excess) AS peak_excess,
    first(extract_date ORDER BY excess DESC, extract_date) AS peak_date, bool_or(n = latest) AS is_open
FROM breaches
GROUP BY customer, run
