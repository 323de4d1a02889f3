-- uses: file_layouts
SELECT statement_kind, column_name, count(*) AS line_count
FROM (SELECT *, unnest(column_names) AS column_name FROM file_layouts) JOIN feed_lines USING (file_id)
GROUP BY ALL
