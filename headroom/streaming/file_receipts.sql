-- uses: statement_fields=received_fields statement_rows
SELECT file_id, source AS statement_kind, extract_date, count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'short') AS short_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
    coalesce(sum(amount), 0) AS amount
FROM statement_rows
GROUP BY ALL
