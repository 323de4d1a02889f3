-- uses: statement_rows
WITH arrivals AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY extract_date, branch ORDER BY received_at
    ) > 30 * 60 * 1000000::BIGINT AS after_silence
    FROM statement_rows
    WHERE source = 'loan'
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY extract_date, branch ORDER BY received_at) AS session
    FROM arrivals
)
SELECT extract_date, branch, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS row_count,
    count(*) - count(amount) AS unreadable_count, coalesce(sum(amount), 0) AS amount, bool_and(is_late) AS is_late
FROM numbered
GROUP BY extract_date, branch, session
