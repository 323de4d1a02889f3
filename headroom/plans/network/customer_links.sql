-- Every pair of linked customers, in both directions.
-- uses: limit_rows statement_rows
WITH holders AS (
    SELECT DISTINCT source, contract, customer FROM statement_rows
    WHERE is_real AND source IN ('loan', 'overdraft', 'card')
),
links AS (
    SELECT holder AS one, customer AS other FROM limit_rows WHERE is_real AND holder NOT IN ('0', 'null')
    UNION
    SELECT a.customer, b.customer FROM holders a JOIN holders b USING (source, contract)
)
SELECT one, other FROM links WHERE one <> other
UNION
SELECT other, one FROM links WHERE one <> other
