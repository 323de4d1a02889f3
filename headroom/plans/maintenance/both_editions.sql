-- All rows, and the on-time ones again under a date far ahead, so that one pass yields both reports.
-- uses: arrived_fields=statement_fields
SELECT * FROM arrived_fields
UNION ALL
SELECT * REPLACE (extract_date + 1000000 AS extract_date) FROM arrived_fields
WHERE epoch_us(received_at) < epoch_us(extract_date::TIMESTAMP + INTERVAL 3 DAY)
