-- The loadable lines of the extracts whose delivery is complete and sound.
-- uses: file_layouts read_statement_files
SELECT statement_kind AS source, extract_date, NULL::TIMESTAMPTZ AS received_at, field_values AS f
FROM read_statement_files
WHERE status <> 'malformed' AND extract_date IN (
    SELECT extract_date FROM file_layouts GROUP BY ALL HAVING bool_and(accepted) AND count(DISTINCT statement_kind) = 7
)
