-- uses: settings classified_rows
WITH written AS (
    SELECT *, CASE length(raw_reference) WHEN 7 THEN raw_reference[1:4] WHEN 9 THEN raw_reference[3:6] END AS product
    FROM classified_rows
    WHERE source IN ('loan', 'guarantee', 'lc')
),
classified AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(product, (SELECT revolving_products FROM settings)) THEN 'quayvong'
            WHEN regexp_full_match(product, (SELECT non_revolving_products FROM settings)) THEN 'khongquayvong'
            ELSE if(source = 'loan', 'khac', 'quayvong')
        END AS text_class
    FROM written
)
SELECT extract_date, source, loaiduno AS numeric_class, text_class, count(*) AS row_count,
    coalesce(sum(local_amount), 0) AS amount
FROM classified
GROUP BY ALL
