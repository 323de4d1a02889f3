-- uses: customer_exposure
SELECT extract_date,
    CASE WHEN granted < 1000000000 THEN 'small' WHEN granted < 50000000000 THEN 'medium' ELSE 'large' END AS size_band,
    count(*) AS customer_count, sum(exposure) / sum(granted) AS overall,
    quantile_cont(utilisation, 0.25) AS p25, quantile_cont(utilisation, 0.5) AS p50,
    quantile_cont(utilisation, 0.75) AS p75, quantile_cont(utilisation, 0.9) AS p90,
    quantile_cont(utilisation, 0.99) AS p99
FROM customer_exposure
WHERE granted > 0
GROUP BY ALL
