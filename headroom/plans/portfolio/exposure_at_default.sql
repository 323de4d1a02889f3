-- uses: customer_exposure
WITH parts AS (
    SELECT extract_date, customer, granted, greatest(loans + overdrafts + overdue + cards, 0) AS debt,
        greatest(guarantees, 0) AS guarantees, greatest(lcs, 0) AS lcs
    FROM customer_exposure
)
SELECT *, greatest(granted - debt - guarantees - lcs, 0) AS undrawn,
    debt + guarantees + round(lcs * 0.2, 4) + round(undrawn * 0.4, 4) AS at_default
FROM parts
