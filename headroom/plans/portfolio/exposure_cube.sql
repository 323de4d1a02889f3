-- uses: exposure_positions
SELECT extract_date, grouping(source, loaiduno, branch)::INTEGER AS rolled_up, source, loaiduno, branch,
    count(*) AS position_count, count(DISTINCT customer) FILTER (customer NOT IN ('0', 'null')) AS customer_count,
    coalesce(sum(amount), 0) AS amount
FROM exposure_positions
GROUP BY extract_date, CUBE (source, loaiduno, branch)
