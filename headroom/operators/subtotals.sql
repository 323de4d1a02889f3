-- uses: settings exposure_positions
SELECT extract_date, source, customer, loaiduno, count(*) AS row_count,
    CASE WHEN count(amount) = count(*) OR (SELECT skip_unreadable_balances FROM settings) THEN sum(amount) END
        AS amount
FROM exposure_positions
GROUP BY extract_date, source, customer, loaiduno
