-- uses: statement_rows
SELECT o.extract_date, o.customer, o.contract AS overdue_contract, o.amount::DECIMAL(38, 4) AS overdue_amount,
    o.received_at, a.contract AS account, -a.amount::DECIMAL(38, 4) AS overdrawn
FROM statement_rows o
LEFT JOIN (FROM statement_rows WHERE source = 'overdraft' AND amount < 0) a
    ON a.extract_date = o.extract_date AND a.customer = o.customer
    AND abs(epoch_us(a.received_at) - epoch_us(o.received_at)) <= 48 * 3600 * 1000000::BIGINT
WHERE o.source = 'overdue' AND o.is_real
