-- uses: customer_exposure
SELECT extract_date, (row_number() OVER largest_first)::INTEGER AS exposure_rank, customer, exposure, granted,
    exposure / sum(exposure) OVER (PARTITION BY extract_date) AS share,
    sum(exposure) OVER largest_first / sum(exposure) OVER (PARTITION BY extract_date) AS cumulative_share
FROM customer_exposure
WHERE exposure > 0
WINDOW largest_first AS (PARTITION BY extract_date ORDER BY exposure DESC, customer)
QUALIFY exposure_rank <= 100
