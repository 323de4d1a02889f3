-- uses: file_layouts
SELECT file_id, column_names, missing_columns, accepted,
    (SELECT count(*) FROM feed_lines l WHERE l.file_id = f.file_id AND raw_line <> '') AS data_lines
FROM file_layouts f
