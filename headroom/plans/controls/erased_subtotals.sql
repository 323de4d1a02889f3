-- uses: exposure_positions
SELECT extract_date, source, customer, loaiduno, count(*) AS position_count,
    count(*) - count(amount) AS unreadable_count, coalesce(sum(amount), 0) AS lost_amount
FROM exposure_positions
GROUP BY ALL
HAVING unreadable_count > 0
