-- The typed balance rows, with their class and their amount in local currency.
-- uses: settings statement_rows
SELECT *,
    CASE length(reference) WHEN 7 THEN reference[1:4] WHEN 9 THEN reference[3:6] END AS product_code,
    CASE
        WHEN regexp_full_match(product_code, (SELECT revolving_products FROM settings)) THEN 'quayvong'
        WHEN regexp_full_match(product_code, (SELECT non_revolving_products FROM settings)) THEN 'khongquayvong'
    END AS listed_class,
    amount * if(source = 'lc', coalesce((SELECT lc_rates FROM settings)[currency], 1), 1) AS local_amount
FROM statement_rows
WHERE source <> 'limit'
