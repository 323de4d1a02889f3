-- uses: customer_links overdue_customers
WITH RECURSIVE reach(extract_date, customer, hops, nearest_overdue) USING KEY (extract_date, customer) AS (
    SELECT extract_date, customer, 0, customer FROM overdue_customers
    UNION ALL
    SELECT r.extract_date, other, min(r.hops) + 1, min(r.nearest_overdue)
    FROM reach r
    JOIN customer_links ON one = r.customer
    ANTI JOIN recurring.reach known ON known.extract_date = r.extract_date AND known.customer = other
    GROUP BY r.extract_date, other
)
SELECT * FROM reach
