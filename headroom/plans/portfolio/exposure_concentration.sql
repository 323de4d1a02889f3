-- uses: customer_exposure
WITH ranked AS (
    SELECT extract_date, exposure,
        row_number() OVER (PARTITION BY extract_date ORDER BY exposure, customer) AS i,
        sum(exposure) OVER (PARTITION BY extract_date ORDER BY exposure DESC, customer DESC) AS held,
        count(*) OVER (PARTITION BY extract_date) AS n,
        sum(exposure) OVER (PARTITION BY extract_date) AS total
    FROM customer_exposure
    WHERE exposure > 0
)
SELECT extract_date, n AS customer_count, total, sum((exposure / total) ^ 2) AS hhi,
    sum((2 * i - n - 1) * exposure) / (n * total) AS gini,
    sum(exposure) FILTER (i > n - ceil(n / 100)) / total AS top_percent_share,
    count(*) FILTER (held * 5 < total * 4) + 1 AS customers_for_80
FROM ranked
GROUP BY extract_date, n, total
