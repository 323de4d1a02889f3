-- uses: read_statement_files
SELECT file_id, status, statement_kind AS source, extract_date, NULL::TIMESTAMPTZ AS received_at, field_values AS f
FROM read_statement_files
