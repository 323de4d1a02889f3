-- uses: file_layouts
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_line || field_sep, '(?:' || field_pattern || ')+') THEN list_transform(
            regexp_extract_all(raw_line || field_sep, field_pattern, 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
        ) END AS fields
    FROM feed_lines JOIN file_layouts USING (file_id)
    WHERE accepted AND raw_line <> ''
)
SELECT line_id, file_id, statement_kind, extract_date,
    CASE sign(len(fields) - len(column_names)) WHEN 0 THEN 'ok' WHEN -1 THEN 'short' ELSE 'malformed' END AS status,
    CASE WHEN status <> 'malformed' THEN
        list_transform(required, lambda x: nullif(coalesce(fields[list_position(column_names, x)], ''), 'NA'))
    END AS field_values
FROM split
