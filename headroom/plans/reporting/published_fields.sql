-- The rows behind the current editions: all but the late ones of the latest extract.
-- uses: arrived_fields=statement_fields
SELECT * FROM arrived_fields
WHERE extract_date < (SELECT max(extract_date) FROM arrived_fields)
    OR epoch_us(received_at) < epoch_us(extract_date::TIMESTAMP + INTERVAL 3 DAY)
