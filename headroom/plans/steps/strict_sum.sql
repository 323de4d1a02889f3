-- uses: exposure_positions
SELECT extract_date, source, customer, if(count(amount) = count(*), sum(amount), NULL) AS amount
FROM exposure_positions
GROUP BY ALL
