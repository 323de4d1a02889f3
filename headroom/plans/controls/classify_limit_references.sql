-- uses: classified_rows
SELECT source, raw_reference, reference, product_code, listed_class IS NOT NULL AS is_listed, loaiduno,
    count(*) AS row_count
FROM classified_rows
WHERE source IN ('loan', 'guarantee', 'lc')
GROUP BY ALL
