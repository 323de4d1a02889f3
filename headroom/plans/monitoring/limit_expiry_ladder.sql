-- uses: counted_limits
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(expiry_date, '[0-9]{8}') THEN
            try_cast(expiry_date[1:4] || '-' || expiry_date[5:6] || '-' || expiry_date[7:8] AS DATE) - extract_date
        END AS days_left
    FROM counted_limits
)
SELECT extract_date, kind,
    CASE
        WHEN days_left IS NULL THEN if(expiry_date = 'null', 'open_ended', 'unreadable')
        WHEN days_left < 0 THEN 'past'
        WHEN days_left <= 30 THEN 'd0_30'
        WHEN days_left <= 90 THEN 'd31_90'
        WHEN days_left <= 180 THEN 'd91_180'
        WHEN days_left <= 365 THEN 'd181_365'
        ELSE 'over_365'
    END AS expiry_band,
    count(*) AS line_count, count(DISTINCT customer) FILTER (customer NOT IN ('0', 'null')) AS customer_count,
    sum(granted) AS granted, coalesce(sum(remaining), 0) AS remaining
FROM dated
GROUP BY ALL
