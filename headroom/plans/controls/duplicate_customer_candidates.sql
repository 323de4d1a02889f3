-- Compares every name with every other, which is what the job must agree with and must not do.
WITH named AS (
    SELECT DISTINCT
        regexp_replace(trim(customer, ' '), '^0+([0-9])', '\1') AS customer,
        regexp_replace(replace(lower(strip_accents(vn_full_name)), 'đ', 'd'), '[^a-z0-9]', '', 'g') AS name
    FROM (
        SELECT customer, vn_full_name FROM loan_statement
        UNION
        SELECT customer, vn_full_name FROM overdue_statement
    )
),
usable AS (SELECT * FROM named WHERE customer NOT IN ('', '0', 'null') AND length(name) >= 8)
SELECT a.customer AS customer_a, b.customer AS customer_b, min(levenshtein(a.name, b.name))::INTEGER AS distance
FROM usable a
JOIN usable b ON a.customer < b.customer
    AND CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN levenshtein(a.name, b.name) <= 1 END
GROUP BY ALL
