-- uses: balance_rows
WITH holdings AS (
    SELECT extract_date, customer,
        coalesce(nullif(nullif(upper(trim(currency, ' ')), ''), 'NULL'), 'VND') AS currency,
        sum(amount) AS amount, sum(local_amount) AS booked
    FROM balance_rows
    WHERE source = 'lc' AND amount IS NOT NULL
    GROUP BY 1, 2, 3
),
quoted AS (
    SELECT h.*, if(h.currency = 'VND', 1, rate)::DECIMAL(12, 4) AS rate, rate_date
    FROM holdings h
    LEFT JOIN fx_rates q ON q.currency = h.currency AND h.currency <> 'VND' AND rate > 0 AND rate_date <= extract_date
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, customer, h.currency ORDER BY rate_date DESC, published_at DESC, q.rate DESC
    ) = 1
)
SELECT *, round(amount * rate, 4) AS revalued, revalued - booked AS difference FROM quoted
