-- uses: customer_exposure extracts
SELECT e.extract_date, e.customer, e.exposure,
    sum(coalesce(p.exposure, 0)) / count(*) AS average_exposure, max(coalesce(p.exposure, 0)) AS peak_exposure,
    e.exposure - max(coalesce(p.exposure, 0)) FILTER (period.n = x.n - 1) AS exposure_change
FROM customer_exposure e
JOIN extracts x USING (extract_date)
JOIN extracts period ON period.n BETWEEN x.n - 2 AND x.n
LEFT JOIN customer_exposure p ON p.extract_date = period.extract_date AND p.customer = e.customer
GROUP BY e.extract_date, e.customer, e.exposure
