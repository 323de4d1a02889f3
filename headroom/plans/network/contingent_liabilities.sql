-- uses: ultimate_liable_customer customer_exposure
WITH totals AS (
    SELECT u.extract_date, ultimate AS customer, count(*) AS backed_customers,
        coalesce(sum(backed.exposure), 0) AS backed_exposure, coalesce(sum(backed.overdue), 0) AS backed_overdue,
        coalesce(max(own.exposure), 0) AS own_exposure, coalesce(max(own.granted), 0) AS granted
    FROM ultimate_liable_customer u
    LEFT JOIN customer_exposure backed ON backed.extract_date = u.extract_date AND backed.customer = u.customer
    LEFT JOIN customer_exposure own ON own.extract_date = u.extract_date AND own.customer = ultimate
    WHERE ultimate IS NOT NULL
    GROUP BY u.extract_date, ultimate
)
SELECT *, greatest(own_exposure + backed_exposure - granted, 0) AS shortfall FROM totals
