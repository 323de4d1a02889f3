-- uses: balance_rows
SELECT *,
    CASE
        WHEN source = 'loan' THEN coalesce(listed_class, 'khac')
        WHEN source IN ('guarantee', 'lc') THEN coalesce(listed_class, 'quayvong')
        ELSE 'quayvong'
    END AS loaiduno
FROM balance_rows
