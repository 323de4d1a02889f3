-- Walks down from the customers without a backer; whoever is not reached is on or behind a ring.
-- uses: limit_rows
WITH RECURSIVE backers AS (
    SELECT extract_date, holder, first(customer ORDER BY granted DESC, customer) AS backer
    FROM limit_rows
    WHERE is_active AND is_real AND holder NOT IN ('0', 'null') AND holder <> customer
    GROUP BY extract_date, holder
),
walks AS (
    SELECT b.extract_date, b.holder, b.backer AS ultimate, 1 AS depth
    FROM backers b ANTI JOIN backers above ON above.extract_date = b.extract_date AND above.holder = b.backer
    UNION ALL
    SELECT b.extract_date, b.holder, ultimate, depth + 1
    FROM walks w JOIN backers b ON b.extract_date = w.extract_date AND b.backer = w.holder
)
SELECT extract_date, holder AS customer, backer, ultimate, depth, ultimate IS NULL AS is_circular
FROM backers LEFT JOIN walks USING (extract_date, holder)
