-- uses: counted_limits
SELECT extract_date, customer, max(granted) FILTER (flag = 'N') AS largest_revolving,
    coalesce(sum(granted) FILTER (flag = 'Y'), 0) AS non_revolving
FROM counted_limits
GROUP BY ALL
